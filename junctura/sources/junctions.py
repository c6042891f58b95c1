"""Junction observations: aligner junction files, the sample sheet, labelled files.

Junction files are the one input that grows with the data (one file per
sequencing run, many runs).  Everything here is arranged so the big table
is read once, filtered map-side, and never shuffled by run: a run can hold
a large share of all rows.

A run may be delivered more than once; the latest file replaces the
earlier ones on disk.  ``current_rows`` keeps only each run's latest
delivery by a semi-join against a per-run aggregate, which is one row per
run and is broadcast once its size is proven.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from junctura.functions import sample_key, tissue_label
from junctura.runtime import deal_out, materialize, sized_broadcast
from junctura.schemas import LABELLED_JUNCTIONS, SJ_RECORDS, STAR_JUNCTIONS

STAR_COLUMNS = [f.name for f in STAR_JUNCTIONS.fields]
SJ_COLUMNS = [f.name for f in SJ_RECORDS.fields]
JUNCTION_KEY = ["seqname", "start", "end"]
# Most hashes, 8 bytes each, that are broadcast to find a run's repeated junctions.
SHARED_PLACES_LIMIT = 8_000_000


class UnknownSampleError(ValueError):
    """Junction files exist for runs the sample sheet does not list."""


def _read_fields(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of a headerless tab-separated file; a line with another number of fields fails the read.

    The check is part of every column, so it holds whatever columns a query selects.
    """
    lines = spark.read.text(path).filter("value <> ''")
    parts, wanted = F.split("value", "\t", -1), len(schema.fields)
    message = F.concat(F.lit(f"expected {wanted} tab-separated fields, found "), F.size(parts), F.lit(": "), F.col("value"))
    return lines.select(
        *[
            F.when(F.size(parts) == wanted, F.nullif(parts[i], F.lit("")).cast(f.dataType)).otherwise(F.raise_error(message)).alias(f.name)
            for i, f in enumerate(schema.fields)
        ],
        "_metadata",
    )


def read_star_junction_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read aligner junction files matching ``pattern`` (``<dir>/<run>.1/SJ.out.tab``, nine fields a line).

    The parent folder of each file names its run (``sample_dir``) and the
    file's modification time becomes ``file_modified``, giving the layout of
    the gathered junction table.
    """
    return _read_fields(spark, pattern, STAR_JUNCTIONS).select(
        F.regexp_extract("_metadata.file_path", r"([^/]+)/[^/]+$", 1).alias("sample_dir"),
        *STAR_COLUMNS,
        F.col("_metadata.file_modification_time").alias("file_modified"),
    )


def read_labelled_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless, hand-labelled junction file (six fields a line, gzip or plain)."""
    return _read_fields(spark, path, LABELLED_JUNCTIONS).drop("_metadata")


def read_sample_sheet_file(spark: SparkSession, path: str) -> DataFrame:
    """Read an SDRF sample sheet and keep the run id and source name columns."""
    sheet = spark.read.option("header", True).option("sep", "\t").csv(path)
    return sheet.select(
        F.col("`Comment[ENA_RUN]`").alias("ena_run"),
        F.col("`Source Name`").alias("source_name"),
    )


def latest_deliveries(sj: DataFrame) -> DataFrame:
    """One row per run: its latest ``file_modified``.  Map-side combined."""
    return sj.groupBy("sample_dir").agg(F.max("file_modified").alias("file_modified"))


def current_rows(
    sj: DataFrame, distinct: bool = True, where=None, latest: DataFrame | None = None, without: DataFrame | None = None
) -> DataFrame:
    """Rows of each run's latest delivery; exact repeats once when ``distinct``.

    The latest delivery is decided over all rows of a run; ``where`` then
    filters the rows kept (a delivery with no annotated rows still replaces
    the earlier ones), and rows at the junctions of ``without`` are left out
    before any shuffle.  Aggregates that are insensitive to repeats (maxima,
    distinct counts) pass ``distinct=False`` and skip the de-duplicating
    shuffle.  That shuffle deals rows out by junction, so later sums per
    junction, with or without tissue and run, need no other.
    """
    latest = sized_broadcast(latest if latest is not None else latest_deliveries(sj))
    rows = sj if where is None else sj.filter(where)
    rows = rows.join(latest, ["sample_dir", "file_modified"], "left_semi")
    if without is not None:
        rows = rows.join(without, JUNCTION_KEY, "left_anti")
    if not distinct:
        return rows
    # A run's rows all have the same file time by now.
    return deal_out(rows, JUNCTION_KEY, sj.count()).dropDuplicates([c for c in SJ_COLUMNS if c != "file_modified"])


def run_totals(rows: DataFrame) -> DataFrame:
    """Reads of every run and junction, each run reporting a junction in one row or several."""
    any_reads = (F.col("unique_reads") + F.col("multimapping_reads")) > 0
    return rows.groupBy("sample_dir", *JUNCTION_KEY).agg(
        F.sum("unique_reads").alias("unique_reads"),
        F.sum("multimapping_reads").alias("multimapping_reads"),
        F.max(any_reads).alias("any_reads"),
        F.max(F.when(F.col("annotated") == 1, 1).otherwise(0)).alias("annotated"),
    )


def current_run_totals(sj: DataFrame, where=None, latest: DataFrame | None = None) -> DataFrame:
    """``run_totals`` of each run's latest delivery, exact repeats once, without shuffling whole rows.

    A run seldom reports a junction twice.  Only a short hash of run and
    junction is dealt out; rows whose hash occurs once are totals as they
    stand, and just the others are brought together and compared whole.  If
    too many share a hash for a broadcast, all rows are.
    """
    latest = materialize(latest if latest is not None else latest_deliveries(sj))
    rows = current_rows(sj, distinct=False, where=where, latest=latest)
    # 48 bits travel in fewer bytes than 64; a chance match only sends a row the longer way.
    rows = rows.withColumn("_place", F.shiftrightunsigned(F.xxhash64("sample_dir", *JUNCTION_KEY), 16))
    places = deal_out(rows.select("_place"), ["_place"], sj.count()).groupBy("_place").agg(F.count(F.lit(1)).alias("rows"))
    shared = materialize(places.filter("rows > 1"))
    number, total = shared.agg(F.count(F.lit(1)), F.coalesce(F.sum("rows"), F.lit(0))).first()
    if number > SHARED_PLACES_LIMIT:
        return run_totals(current_rows(sj, where=where, latest=latest))
    shared = F.broadcast(shared.select("_place"))
    several = deal_out(rows.join(shared, "_place", "left_semi"), JUNCTION_KEY, total)
    several = several.dropDuplicates([c for c in SJ_COLUMNS if c != "file_modified"])
    single = rows.join(shared, "_place", "left_anti").select(
        "sample_dir", *JUNCTION_KEY, "unique_reads", "multimapping_reads",
        ((F.col("unique_reads") + F.col("multimapping_reads")) > 0).alias("any_reads"),
        F.when(F.col("annotated") == 1, 1).otherwise(0).alias("annotated"),
    )
    return single.unionByName(run_totals(several))


def usable() -> F.Column:
    """Whether a row passes the bound, code and count checks."""
    return (
        (F.col("start") >= 1)
        & (F.col("end") >= F.col("start"))
        & F.col("nstrand").between(0, 2)
        & F.col("intron_motif").between(0, 6)
        & F.col("annotated").isin(0, 1)
        & (F.col("unique_reads") >= 0)
        & (F.col("multimapping_reads") >= 0)
        & (F.col("overhang") >= 0)
    )


def usable_rows(sj: DataFrame) -> DataFrame:
    """Rows that pass the bound, code and count checks; scoring reads only these."""
    return sj.filter(usable())


def scan_star_junctions(sj: DataFrame) -> DataFrame:
    """The current junction file of every run, exact repeats once, unfiltered."""
    return current_rows(sj).select("sample_dir", *STAR_COLUMNS)


def sample_sheet_lookup(sheet: DataFrame) -> DataFrame:
    """One row per run: its directory, smallest source name and tissue.

    The tissue is the source name's text before the first ``_``, kept as
    written (case and spaces included).
    """
    runs = sheet.groupBy("ena_run").agg(F.min("source_name").alias("source_name"))
    return runs.select(
        "ena_run",
        sample_key(F.col("ena_run")).alias("sample_id"),
        "source_name",
        tissue_label(F.col("source_name")).alias("tissue"),
    )


def unknown_runs(sj: DataFrame, sheet: DataFrame, latest: DataFrame | None = None) -> list[str]:
    """Run directories of the junction table that the sample sheet does not list."""
    runs = (latest if latest is not None else latest_deliveries(sj)).select("sample_dir")
    lookup = sample_sheet_lookup(sheet).select(F.col("sample_id").alias("sample_dir"))
    missing = runs.join(lookup, "sample_dir", "left_anti").orderBy("sample_dir")
    return [r["sample_dir"] for r in missing.collect()]


def require_known_runs(sj: DataFrame, sheet: DataFrame, latest: DataFrame | None = None) -> None:
    """Fail, naming every run directory that has no sample sheet row."""
    missing = unknown_runs(sj, sheet, latest)
    if missing:
        raise UnknownSampleError("junction files without a sample sheet row: " + ", ".join(missing))


def label_runs(rows: DataFrame, sheet: DataFrame, how: str = "inner") -> DataFrame:
    """Attach each row's tissue from the sample sheet by its run directory."""
    lookup = sized_broadcast(
        sample_sheet_lookup(sheet).select(F.col("sample_id").alias("sample_dir"), "tissue")
    )
    return rows.join(lookup, "sample_dir", how)


def sample_observations(
    sj: DataFrame, sheet: DataFrame, distinct: bool = True, check: bool = True, totals: bool = False
) -> DataFrame:
    """Annotated junction rows of every run's latest delivery, with the run's tissue.

    Raises ``UnknownSampleError`` naming every run without a sheet row when
    ``check`` is on; a run is never dropped silently.  With ``totals`` each run
    has one row per junction, which spares the shuffle that ``distinct`` needs.
    """
    # One row per run, read by the check, the size check and the broadcast:
    # computed once.
    latest = materialize(latest_deliveries(sj))
    if check:
        require_known_runs(sj, sheet, latest)
    annotated = F.col("annotated") == 1
    if totals:
        rows = current_run_totals(sj, where=annotated & usable(), latest=latest)
    else:
        rows = usable_rows(current_rows(sj, distinct=distinct, where=annotated, latest=latest))
    labelled = label_runs(rows.select("sample_dir", *JUNCTION_KEY, "unique_reads"), sheet)
    return labelled.select("sample_dir", *JUNCTION_KEY, "unique_reads", "tissue")


def labelled_observations(labelled: DataFrame) -> DataFrame:
    """A hand-labelled junction file as observations; ``nstrand`` dropped, values as given."""
    return labelled.select(*JUNCTION_KEY, "unique_reads", "tissue")
