WITH policies AS (
    SELECT
        *,
        replace(upper(auditpolicyname), ' ', '_') AS policy,
        [
            auditstatus, contextstatus, validatestatus, checkingstatus, secmaintstatus,
            objmaintstatus, sysadminstatus, executestatus, errortype
        ] AS codes
    FROM audit_policies
    WHERE side = 'CURRENT' OR (side = 'DESIRED' AND len(objects) > 0)
), bindings AS (
    SELECT
        databasename, side, policy, codes,
        rtrim(o.objectschema, ' ') AS objectschema,
        rtrim(o.objectname, ' ') AS spelt,
        if(side = 'DESIRED' AND spelt = 'DATABASE', 'CURRENT SERVER', spelt) AS objectname,
        o.objecttype,
        if(side = 'DESIRED', coalesce(o.subobjecttype, ' '), o.subobjecttype) AS subobjecttype
    FROM (SELECT *, unnest(objects) AS o FROM policies)
), lines AS (
    SELECT
        databasename, side,
        [
            coalesce(field, '')
            FOR field IN [policy, objectschema, objectname] || codes || [objecttype, subobjecttype]
        ] AS fields
    FROM (FROM bindings UNION ALL BY NAME FROM policies WHERE coalesce(len(objects), 0) = 0)
)
SELECT databasename, side, array_to_string(fields, '#') AS line
FROM lines
