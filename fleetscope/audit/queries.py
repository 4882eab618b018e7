"""Audit jobs that read input tables from a data directory and write to a scratch store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from fleetscope.audit.activity import actor_activity
from fleetscope.audit.statistics import PROFILED_FIELDS, refresh_statistics
from fleetscope.operators.joins import broadcast_if_small, lookup_join
from fleetscope.operators.rows import deduplicate
from fleetscope.session import checkpoint
from fleetscope.sources.inputs import read_input
from fleetscope.sources.schemas import AUDIT_RECORD_KEY, RUN_KEY
from fleetscope.sources.store import Store
