"""Incremental ingestion of hospital stays from a feed of raw CSV lines."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelward.functions.dates import parse_timestamp
from reelward.operators.ranking import get_last_row_per_key
from reelward.plans.hospital.cohorts import with_cohort
from reelward.plans.hospital.discharges import stays_per_patient, tidy_discharges
from reelward.sources.deliveries import AppendTable, UpsertTable
from reelward.sources.tables import read_table, write_tables
from reelward.sources.workspace import ScratchSpace, resolve_output_folder

OK = "ok"
MALFORMED = "malformed"
BAD_NUMBER = "bad_number"

# Spark's CSV parser repairs stray and unclosed quotes, so it would accept malformed lines.
# These patterns never backtrack, so they handle lines of any length.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_SEVEN_FIELDS_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{6}}\z"
_ID_AND_YEAR_PATTERN = r'\A("?)\d{1,18}\1,("?)\d{4}\2,'
_PATIENT_KEY = ["cohort", "patient_id"]
_RECORD_SCHEMA = "cohort string, patient_id long, line_id long, diagnosis string"


def parse_feed(lines: DataFrame) -> DataFrame:
    """Add a ``status`` and the seven typed fields to each line, skipping headers and empty lines.

    The fields are null unless the status is ``ok``. An invalid date alone does not reject a line.
    """
    line, fields = F.col("raw_line"), F.col("fields")
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"{_FIELD_PATTERN},")
    )
    status = F.when(~line.rlike(_SEVEN_FIELDS_PATTERN), MALFORMED).when(
        line.rlike(_ID_AND_YEAR_PATTERN), OK
    )
    return (
        lines.filter((F.col("line_no") > 1) & (line != ""))
        .withColumn("status", status.otherwise(BAD_NUMBER))
        .withColumn(
            "fields", F.when(F.col("status") == OK, F.transform(raw_fields, _unquote))
        )
        .select(
            *lines.columns,
            "status",
            fields[0].cast("long").alias("patient_id"),
            fields[1].cast("int").alias("yr"),
            fields[2].alias("month_name"),
            parse_timestamp(fields[3]).alias("admitted_at"),
            parse_timestamp(fields[4]).alias("discharged_at"),
            fields[5].alias("diagnosis"),
            fields[6].alias("discharge_type"),
        )
    )


class StayCountStore:
    """Persistent stay count and last diagnosis per cohort and patient.

    Records are first appended to a journal, which is used to deduplicate replayed lines. Each count
    tracks the ``line_id`` of its diagnosis. Batches may therefore overlap or arrive out of order,
    and after an interruption any pending batches are applied from the journal.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = StructType.fromDDL(
            "cohort string, patient_id long, stays long, n_added long, last_diagnosis string, "
            "last_line_id long"
        )
        self._table = UpsertTable(spark, f"{folder}/stay_counts", schema, _PATIENT_KEY)
        self._journal = AppendTable(
            spark, f"{folder}/merged_records", StructType.fromDDL(_RECORD_SCHEMA)
        )

    def start(self, discharges: DataFrame) -> None:
        """Initialize the counts from existing discharges, unless already initialized."""
        counts = stays_per_patient(tidy_discharges(discharges)).withColumns(
            {
                "n_added": F.lit(0).cast("long"),
                "last_diagnosis": F.col("diagnosis"),
                "last_line_id": F.lit(None).cast("long"),
            }
        )
        self._table.upsert("start", counts)

    def merge(self, lines: DataFrame) -> None:
        """Add one stay per valid line that has not been merged before."""
        new_df = with_cohort(
            parse_feed(lines.join(self._journal.read(), "line_id", "left_anti"))
        )
        if not new_df.isEmpty():
            self._journal.append(f"delivery {len(self._journal.deliveries())}", new_df)
        applied_batch_ids = set(self._table.deliveries())
        for batch_id in self._journal.deliveries():
            if batch_id not in applied_batch_ids:
                self._count(batch_id, self._journal.changes(batch_id))

    def _count(self, batch_id: str, records: DataFrame) -> None:
        updates = get_last_row_per_key(
            records, _PATIENT_KEY, "line_id", F.count("*").alias("n_arrived")
        )
        is_outdated = F.col("line_id") < F.col("last_line_id")
        diagnosis = F.when(is_outdated, F.col("last_diagnosis")).otherwise(
            F.col("diagnosis")
        )
        merged = updates.join(self._table.read(), _PATIENT_KEY, "left").withColumns(
            {
                "stays": F.zeroifnull("stays") + F.col("n_arrived"),
                "n_added": F.zeroifnull("n_added") + F.col("n_arrived"),
                "last_diagnosis": diagnosis,
                "last_line_id": F.greatest("last_line_id", "line_id"),
            }
        )
        self._table.upsert(batch_id, merged)

    def read(self) -> DataFrame:
        """Return the current counts with a ``change_kind`` of inserted, updated or unchanged."""
        n_added = F.col("n_added")
        kind = F.when(n_added == 0, "unchanged").when(
            n_added == F.col("stays"), "inserted"
        )
        counts = self._table.read().drop("last_line_id")
        return counts.withColumn("change_kind", kind.otherwise("updated"))


def ingest_discharge_feed(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the feed and return the result for every line.

    Valid records are written to ``feed_accepted``. Invalid lines are written to
    ``feed_quarantine``, with their source file and line number.
    """
    lines = read_table(spark, input_dir, "discharge_feed")
    with ScratchSpace(spark) as scratch:
        parsed = scratch.hold(parse_feed(lines))
        is_ok = F.col("status") == OK
        tables = {
            "feed_accepted": parsed.filter(is_ok).drop(
                "file_name", "line_no", "raw_line"
            ),
            "feed_quarantine": parsed.filter(~is_ok).select(*lines.columns, "status"),
        }
        accepted, rejected = write_tables(
            tables, resolve_output_folder(spark, output_dir)
        ).values()
    return accepted.unionByName(
        rejected.select("line_id", "status"), allowMissingColumns=True
    )


def merge_discharge_feed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n_deliveries: int = 2,
) -> DataFrame:
    """Initialize the stay counts from the discharges, upsert the feed, and return the counts.

    The feed is merged in ``n_deliveries`` batches by ``line_id`` range. A later run processes every
    line that has not been merged yet, including late-arriving ones.
    """
    lines = read_table(spark, input_dir, "discharge_feed")
    store = StayCountStore(spark, resolve_output_folder(spark, output_dir))
    store.start(read_table(spark, input_dir, "discharges"))
    min_id, max_id = lines.agg(F.min("line_id"), F.max("line_id")).first()
    if min_id is not None:
        batch_size = math.ceil((max_id - min_id + 1) / n_deliveries)
        for start in range(min_id, max_id + 1, batch_size):
            end = min(start + batch_size - 1, max_id)
            store.merge(lines.filter(F.col("line_id").between(start, end)))
    return store.read()


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    text = F.when(field.startswith('"'), unescaped).otherwise(field)
    return F.when(text != "", text)
