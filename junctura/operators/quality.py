"""Input checks: junction files, sample sheets and annotation releases.

Each check reduces its table to counts per problem in one pass: rows are
grouped once by their full content (giving the copy count of every distinct
row), flagged with small broadcast lookups (latest delivery per run, sheet
runs), and the flags are exploded into (problem, weight) pairs and summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from junctura.functions import percent_decode
from junctura.runtime import deal_out, sized_broadcast
from junctura.sources.gff import LINE_COLUMNS
from junctura.sources.junctions import SJ_COLUMNS, latest_deliveries, sample_sheet_lookup

JUNCTION_KEY = ["seqname", "start", "end"]

# Motif codes of the aligner and the strand each implies (0 undefined, 1 +, 2 -).
MOTIF_STRAND = {0: 0, 1: 1, 2: 2, 3: 1, 4: 2, 5: 1, 6: 2}


def _problems(flags: list[tuple[str, F.Column, F.Column]]) -> F.Column:
    """Array of (problem, weight) structs for the flags that hold on a row."""
    return F.filter(
        F.array(*[F.struct(F.lit(name).alias("problem"), F.when(cond, weight).otherwise(F.lit(0)).alias("weight"))
                  for name, cond, weight in flags]),
        lambda p: p["weight"] > 0,
    )


def junction_row_flags(sj: DataFrame, sheet: DataFrame) -> DataFrame:
    """Distinct junction-file rows with their copy count and problem flags."""
    # Few rows repeat, so counting them before the exchange would only fill memory.
    copies = deal_out(sj, JUNCTION_KEY).groupBy(*SJ_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    latest = sized_broadcast(latest_deliveries(sj).withColumnRenamed("file_modified", "_latest"))
    known = sized_broadcast(
        sample_sheet_lookup(sheet).select(F.col("sample_id").alias("sample_dir"), F.lit(True).alias("_known"))
    )
    flagged = copies.join(latest, "sample_dir", "left").join(known, "sample_dir", "left")
    motif = F.col("intron_motif")
    strand = F.col("nstrand")
    conflict = F.lit(False)
    for code, implied in MOTIF_STRAND.items():
        conflict = conflict | ((motif == code) & (strand != implied))
    return flagged.select(
        *SJ_COLUMNS,
        "copies",
        (F.col("file_modified") < F.col("_latest")).alias("superseded"),
        ((F.col("start") < 1) | (F.col("end") < F.col("start"))).alias("bad_bounds"),
        (~strand.between(0, 2) | ~motif.between(0, 6) | ~F.col("annotated").isin(0, 1)).alias("bad_code"),
        ((F.col("unique_reads") < 0) | (F.col("multimapping_reads") < 0) | (F.col("overhang") < 0)).alias(
            "negative_count"
        ),
        conflict.alias("strand_motif_conflict"),
        F.col("_known").isNull().alias("unknown_sample"),
    )


def junction_file_validation(sj: DataFrame, sheet: DataFrame) -> DataFrame:
    """Affected rows per (sample_dir, problem); a row may count under several problems."""
    flags = junction_row_flags(sj, sheet)
    n = F.col("copies")
    problems = _problems([
        ("superseded", F.col("superseded"), n),
        ("repeated_row", n > 1, n - 1),
        ("bad_bounds", F.col("bad_bounds"), n),
        ("bad_code", F.col("bad_code"), n),
        ("negative_count", F.col("negative_count"), n),
        ("strand_motif_conflict", F.col("strand_motif_conflict"), n),
        ("unknown_sample", F.col("unknown_sample"), n),
    ])
    exploded = flags.select("sample_dir", F.explode(problems).alias("p"))
    return exploded.groupBy("sample_dir", F.col("p.problem").alias("problem")).agg(
        F.sum("p.weight").cast("bigint").alias("rows")
    )


def junction_quarantine(sj: DataFrame) -> DataFrame:
    """Rows that cannot be used, one row per (row, problem)."""
    motif, strand = F.col("intron_motif"), F.col("nstrand")
    problems = F.filter(
        F.array(
            F.when((F.col("start") < 1) | (F.col("end") < F.col("start")), F.lit("bad_bounds")),
            F.when(~strand.between(0, 2) | ~motif.between(0, 6) | ~F.col("annotated").isin(0, 1), F.lit("bad_code")),
            F.when(
                (F.col("unique_reads") < 0) | (F.col("multimapping_reads") < 0) | (F.col("overhang") < 0),
                F.lit("negative_count"),
            ),
        ),
        lambda p: p.isNotNull(),
    )
    return sj.select(*SJ_COLUMNS, F.explode(problems).alias("problem"))


def sheet_consistency(sheet: DataFrame, sj: DataFrame) -> DataFrame:
    """Sample sheet problems per run: conflicting names, repeats, layouts, missing files or rows."""
    per_run = sheet.groupBy("ena_run").agg(
        F.count_distinct("source_name").alias("names"),
        F.sort_array(F.collect_set(F.when(F.col("library_layout") == "PAIRED", F.col("read_index")))).alias("paired_idx"),
        F.count_if((F.col("library_layout") == "PAIRED") & F.col("read_index").isNull()).alias("paired_null_idx"),
        F.count_if(F.col("library_layout") == "PAIRED").alias("paired_rows"),
        F.count_distinct(F.when(F.col("library_layout") == "SINGLE", F.col("fastq_uri"))).alias("single_uris"),
    )
    repeated = sheet.groupBy(*sheet.columns).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    run_dirs = latest_deliveries(sj).select("sample_dir")
    sheet_dirs = sheet.select(F.concat(F.col("ena_run"), F.lit(".1")).alias("sample_dir"), "ena_run").distinct()
    bad_layout = (F.col("paired_rows") > 0) & (
        (F.col("paired_idx") != F.array(F.lit(1), F.lit(2))) | (F.col("paired_null_idx") > 0)
    ) | (F.col("single_uris") > 1)
    found = [
        per_run.filter(F.col("names") > 1).select(F.col("ena_run").alias("run"), F.lit("conflicting_source_name").alias("problem")),
        repeated.select(F.col("ena_run").alias("run"), F.lit("repeated_row").alias("problem")),
        per_run.filter(bad_layout).select(F.col("ena_run").alias("run"), F.lit("layout_mismatch").alias("problem")),
        sheet_dirs.join(run_dirs, "sample_dir", "left_anti").select(
            F.col("ena_run").alias("run"), F.lit("no_junction_file").alias("problem")
        ),
        run_dirs.join(sheet_dirs, "sample_dir", "left_anti").select(
            F.regexp_replace("sample_dir", r"\.1$", "").alias("run"), F.lit("no_sheet_row").alias("problem")
        ),
    ]
    out = found[0]
    for df in found[1:]:
        out = out.unionByName(df)
    return out.distinct()


def sample_junction_stats(sj: DataFrame, sheet: DataFrame) -> DataFrame:
    """Per-run delivery counts and figures of the latest delivery, with the run's tissue."""
    deliveries = sj.groupBy("sample_dir").agg(
        F.count_distinct("file_modified").alias("deliveries"),
        F.max("file_modified").alias("latest"),
    )
    latest = sized_broadcast(deliveries.select("sample_dir", F.col("latest").alias("file_modified")))
    current = sj.join(latest, ["sample_dir", "file_modified"], "left_semi").dropDuplicates(SJ_COLUMNS)
    figures = current.groupBy("sample_dir").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("annotated") == 1).alias("annotated_rows"),
        F.count_if(F.col("unique_reads") == 0).alias("zero_unique_rows"),
        F.sum("unique_reads").alias("unique_reads_total"),
        F.sum("multimapping_reads").alias("multimapping_reads_total"),
    )
    tissues = sized_broadcast(sample_sheet_lookup(sheet).select(F.col("sample_id").alias("sample_dir"), "tissue"))
    joined = deliveries.join(figures, "sample_dir", "left").join(tissues, "sample_dir", "left")
    return joined.select(
        "sample_dir", "tissue", "deliveries", "latest",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("annotated_rows", F.lit(0)).cast("bigint").alias("annotated_rows"),
        F.coalesce("zero_unique_rows", F.lit(0)).cast("bigint").alias("zero_unique_rows"),
        F.coalesce("unique_reads_total", F.lit(0)).cast("bigint").alias("unique_reads_total"),
        F.coalesce("multimapping_reads_total", F.lit(0)).cast("bigint").alias("multimapping_reads_total"),
        F.try_divide(F.col("annotated_rows").cast("double"), F.col("rows").cast("double")).alias("annotated_fraction"),
    )


def redelivery_changes(sj: DataFrame) -> DataFrame:
    """Positions whose unique reads changed between a run's previous and latest delivery.

    The two deliveries of each re-delivered run are tagged through a small
    per-delivery table; one aggregation per position then yields both
    counts, with no outer join of the large table.
    """
    deliveries = sj.select("sample_dir", "file_modified").distinct()
    ranked = deliveries.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("sample_dir").orderBy(F.col("file_modified").desc()))
    )
    pairs = ranked.filter(F.col("_rank") <= 2).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy("sample_dir"))
    ).filter(F.col("_n") == 2).select("sample_dir", "file_modified", (F.col("_rank") == 1).alias("_is_latest"))
    tagged = sj.join(sized_broadcast(pairs), ["sample_dir", "file_modified"])
    latest, previous = F.col("_is_latest"), ~F.col("_is_latest")
    per_position = tagged.groupBy("sample_dir", *JUNCTION_KEY).agg(
        F.max(F.when(previous, F.col("unique_reads"))).alias("previous_unique_reads"),
        F.max(F.when(latest, F.col("unique_reads"))).alias("latest_unique_reads"),
        F.count_if(previous).alias("_in_previous"),
        F.count_if(latest).alias("_in_latest"),
    )
    changed = (
        (F.col("_in_previous") == 0)
        | (F.col("_in_latest") == 0)
        | (F.col("previous_unique_reads") != F.col("latest_unique_reads"))
        | (F.col("previous_unique_reads").isNull() != F.col("latest_unique_reads").isNull())
    )
    return per_position.filter(changed).select(
        "sample_dir", *JUNCTION_KEY, "previous_unique_reads", "latest_unique_reads"
    )


def labelled_tissue_variants(labelled: DataFrame) -> DataFrame:
    """Tissue labels of a labelled file with their normalised form and variant count."""
    per_label = labelled.groupBy("tissue").agg(F.count(F.lit(1)).alias("rows"))
    normalised = F.lower(F.regexp_replace(F.col("tissue"), r"^\s+|\s+$", ""))
    with_norm = per_label.withColumn("normalised", normalised)
    variants = F.when(F.col("tissue").isNull(), F.lit(1)).otherwise(
        F.count(F.col("tissue")).over(Window.partitionBy("normalised"))
    )
    return with_norm.select("tissue", "rows", "normalised", variants.cast("bigint").alias("variants"))


# --------------------------------------------------------------------------- annotation


TRANSCRIPT_LEVEL_EXCLUDED = (
    "gene", "exon", "CDS", "five_prime_UTR", "three_prime_UTR", "UTR", "start_codon", "stop_codon",
)


def annotation_line_problems(lines: DataFrame, release: str) -> DataFrame:
    """Lines of a release with their copy count and problem flags.

    Transcript IDs are the IDs of lines below a gene that are not exon, CDS,
    UTR or codon lines (``transcript``, ``mRNA``, ``lnc_RNA`` ...).
    """
    rel = lines.filter(F.col("release") == F.lit(release))
    is_comment = F.col("seqname").startswith("#")
    features = rel.filter(~is_comment)
    copies = features.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    raw_id = F.nullif(F.regexp_extract(F.col("attributes"), r"(?:^|;)ID=([^;]*)", 1), F.lit(""))
    raw_parent = F.nullif(F.regexp_extract(F.col("attributes"), r"(?:^|;)Parent=([^;]*)", 1), F.lit(""))
    transcript_ids = (
        features.filter(~F.col("type").isin(*TRANSCRIPT_LEVEL_EXCLUDED) & raw_parent.isNotNull())
        .select(percent_decode(raw_id).alias("parent_id"))
        .filter(F.col("parent_id").isNotNull())
        .distinct()
    )
    with_parents = copies.withColumn("_line", F.xxhash64(*LINE_COLUMNS)).withColumn(
        "_parents", F.transform(F.split(raw_parent, ","), lambda p: percent_decode(p))
    )
    linked = with_parents.select("_line", F.explode_outer("_parents").alias("parent_id"), "type", "seqname", "start", "end")
    parent_ok = (
        linked.filter(F.col("type").isin("exon", "CDS"))
        .join(transcript_ids.withColumn("_is_tx", F.lit(True)), "parent_id", "left")
        .groupBy("_line")
        .agg(F.count_if(F.col("_is_tx")).alias("_tx_parents"))
    )
    exon_links = linked.filter(F.col("type") == "exon").select(
        F.col("parent_id"), F.col("seqname").alias("_es"), F.col("start").alias("_e0"), F.col("end").alias("_e1")
    ).filter(F.col("parent_id").isNotNull())
    cds_links = linked.filter(F.col("type") == "CDS")
    contained = (
        cds_links.join(
            exon_links,
            (cds_links["parent_id"] == exon_links["parent_id"])
            & (F.col("seqname") == F.col("_es"))
            & (F.col("_e0") <= F.col("start"))
            & (F.col("end") <= F.col("_e1")),
            "left",
        )
        .groupBy("_line")
        .agg(F.count(F.col("_es")).alias("_containing"))
    )
    flagged = with_parents.join(parent_ok, "_line", "left").join(contained, "_line", "left")
    return flagged.select(
        *LINE_COLUMNS,
        "copies",
        (F.col("start").isNull() | F.col("end").isNull() | (F.col("start") < 1) | (F.col("end") < F.col("start"))).alias(
            "bad_bounds"
        ),
        (F.col("strand").isNull() | ~F.col("strand").isin("+", "-", ".")).alias("bad_strand"),
        (F.col("type").isin("exon", "CDS") & (F.coalesce(F.col("_tx_parents"), F.lit(0)) == 0)).alias("missing_parent"),
        ((F.col("type") == "CDS") & (F.coalesce(F.col("_containing"), F.lit(0)) == 0)).alias("cds_outside_exon"),
    )


def annotation_validation(lines: DataFrame, release: str) -> DataFrame:
    """Lines affected per problem kind of one release; only kinds that occur."""
    flags = annotation_line_problems(lines, release)
    n = F.col("copies")
    problems = _problems([
        ("repeated_line", n > 1, n - 1),
        ("bad_bounds", F.col("bad_bounds"), n),
        ("bad_strand", F.col("bad_strand"), n),
        ("missing_parent", F.col("missing_parent"), n),
        ("cds_outside_exon", F.col("cds_outside_exon"), n),
    ])
    counted = flags.select(F.explode(problems).alias("p")).groupBy(F.col("p.problem").alias("problem")).agg(
        F.sum("p.weight").cast("bigint").alias("lines")
    )
    comments = (
        lines.filter((F.col("release") == F.lit(release)) & F.col("seqname").startswith("#"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(F.lit("comment").alias("problem"), "lines")
        .filter(F.col("lines") > 0)
    )
    return counted.unionByName(comments)


def annotation_quarantine(lines: DataFrame, release: str) -> DataFrame:
    """Unusable feature lines (bad bounds, bad strand, missing parent) with their problem."""
    flags = annotation_line_problems(lines, release)
    problems = F.filter(
        F.array(
            F.when(F.col("bad_bounds"), F.lit("bad_bounds")),
            F.when(F.col("bad_strand"), F.lit("bad_strand")),
            F.when(F.col("missing_parent"), F.lit("missing_parent")),
        ),
        lambda p: p.isNotNull(),
    )
    return flags.select(*LINE_COLUMNS, "copies", F.explode(problems).alias("problem"))
