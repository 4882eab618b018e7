"""Parse the small XML documents that database monitors store in a column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, from_xml, regexp_replace, when
from pyspark.sql.types import StringType, StructField, StructType

from fleetscope.functions.columns import ColumnOrName

_CORRUPT_RECORD_COLUMN = "_ill_formed"
_OPTIONS = {
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
    "excludeAttribute": "true",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Spark's parser stops at the end of the root element, so trailing content is validated separately.
_XML_MISC_PATTERN = r"(?:\s|<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>]*>)*+"
_NOT_MARKUP = r"<!\[CDATA\[.*?\]\]>|<!--.*?-->|<\?.*?\?>|[^<]++"
_ENDS_WITH_ROOT = rf"(?s)\A{_XML_MISC_PATTERN}<([^\s/>]++)(?:{_NOT_MARKUP}|<(?!/\1\s*>))*+</\1\s*>{_XML_MISC_PATTERN}\z"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def parse_well_formed_xml(document: ColumnOrName, schema: StructType) -> Column:
    """Parse the root element's children into a single-struct array for the caller to explode.

    The array is null or empty unless the entire document is well-formed, so a partial parse
    of a truncated document is never treated as a complete record.
    """
    document = regexp_replace(document, _BYTE_ORDER_MARK, "")
    parse_schema = StructType(
        [*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    parsed = array(from_xml(document, parse_schema, _OPTIONS))
    valid_records = F.filter(
        parsed, lambda record: record[_CORRUPT_RECORD_COLUMN].isNull()
    )
    return when(document.rlike(_ENDS_WITH_ROOT), valid_records)
