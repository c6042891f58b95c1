"""Jobs that compare runs, tissues, transcripts and splice sites over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from junctura.operators import catalog as cat
from junctura.operators import isoforms, nearest, run_influence, run_profiles, usage
from junctura.operators import peaks as pk
from junctura.operators import run_components as rc
from junctura.operators import scoring as sc
from junctura.operators import summaries as sm
from junctura.plans import inputs, jobs
from junctura.runtime import materialize, sized_broadcast
from junctura.sources import gff
from junctura.sources import junctions as jn

JUNCTION_KEY = ["seqname", "start", "end"]


def differential_junction_usage(spark: SparkSession, tables_dir: str, least_runs: int = usage.LEAST_RUNS) -> DataFrame:
    """Junctions that one tissue uses differently from all others, tested within clusters of competing junctions."""
    return usage.differential_usage(jobs._peak_observations(spark, tables_dir), least_runs)


def run_profile_outliers(spark: SparkSession, tables_dir: str, deviations: float = run_profiles.DEVIATIONS) -> DataFrame:
    """Runs whose junction profile is far from every tissue, such as failed or contaminated samples."""
    return run_profiles.profile_outliers(jobs._peak_observations(spark, tables_dir), deviations)


def transcript_read_shares(
    spark: SparkSession, tables_dir: str, release: str = jobs.DEFAULT_RELEASE, change: float = isoforms.SHARE_CHANGE
) -> DataFrame:
    """Each tissue's junction reads, divided among the transcripts that share the junctions."""
    return isoforms.read_shares(jobs._introns(spark, tables_dir, release), jobs.sample_observations(spark, tables_dir), change)


def nearest_annotated_site(spark: SparkSession, tables_dir: str, release: str = jobs.DEFAULT_RELEASE) -> DataFrame:
    """How far the ends of each novel junction lie from the closest annotated splice sites."""
    introns = materialize(jobs.derive_introns(spark, tables_dir, release).select(*JUNCTION_KEY).distinct())
    positions = sized_broadcast(introns)
    novel = sm.novel_junctions(jn.current_rows(inputs.sj_records(spark, tables_dir), without=positions), positions)
    return nearest.nearest_sites(novel, introns)


def gene_exon_segments(spark: SparkSession, tables_dir: str, release: str = jobs.DEFAULT_RELEASE) -> DataFrame:
    """Disjoint exon segments of every gene with the transcripts that cover each, as units for counting reads."""
    return isoforms.exon_segments(jobs.select_features(spark, tables_dir, release).filter("type = 'exon'"))


def alternative_paths(spark: SparkSession, tables_dir: str, release: str = jobs.DEFAULT_RELEASE) -> DataFrame:
    """A catalog of splicing events: the ways between two shared exons, with the read support of each."""
    exons = jobs.select_features(spark, tables_dir, release).filter("type = 'exon'")
    return isoforms.alternative_paths(exons, pk.peak_per_junction(jobs._peak_observations(spark, tables_dir)))


def release_score_changes(spark: SparkSession, tables_dir: str, left: str = jobs.DEFAULT_RELEASE, right: str = "g91") -> DataFrame:
    """Transcripts whose weakest-junction score differs between two releases scored against the same runs.

    Peaks cover every junction, as the aligner's ``annotated`` mark describes
    one release only.  Transcripts are matched by id without its version.
    """
    lines = inputs.all_gff_lines(spark, tables_dir)
    introns = {}
    for release in {left, right}:
        features = materialize(gff.select_features(lines, release))
        introns[release] = materialize(cat.catalog_introns_from_exons(materialize(jobs.exons_of(features, release))))
    positions = introns[left].select(*JUNCTION_KEY).unionByName(introns[right].select(*JUNCTION_KEY)).distinct()
    seen = jn.current_rows(inputs.sj_records(spark, tables_dir), distinct=False)
    peaks = seen.join(sized_broadcast(positions), JUNCTION_KEY, "left_semi").groupBy(*JUNCTION_KEY).agg(
        F.max("unique_reads").alias("unique_reads"), F.lit(None).cast("string").alias("tissue")
    )
    peaks = materialize(peaks)
    shown = ["gene_id", "transcript_id", "start", "end", "unique_reads", "RNA2sj", "RNA2sj_cds"]

    def scored(side: str, release: str) -> DataFrame:
        weakest = sc.weakest_junction(sc.score_junctions(sc.map_junctions(introns[release], peaks)))
        return weakest.select(
            F.regexp_replace("transcript_id", r"\.[0-9]+$", "").alias("unversioned"), *[F.col(c).alias(f"{side}_{c}") for c in shown]
        )

    pairs = scored("left", left).join(scored("right", right), "unversioned").drop("unversioned")
    same = [F.col(f"left_{c}").eqNullSafe(F.col(f"right_{c}")) for c in ("RNA2sj", "RNA2sj_cds")]
    return pairs.filter(~(same[0] & same[1]))


def run_components(spark: SparkSession, tables_dir: str, n: int = rc.COMPONENTS) -> DataFrame:
    """The main axes along which runs differ, to reveal batch effects before runs are pooled."""
    return rc.run_components(jobs._peak_observations(spark, tables_dir), n)


def junction_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many junctions each tissue reveals with one, two and more runs, to judge whether further runs pay."""
    return run_influence.junction_discovery(jobs._peak_observations(spark, tables_dir))


def single_run_dependence(spark: SparkSession, tables_dir: str, release: str = jobs.DEFAULT_RELEASE) -> DataFrame:
    """Transcript scores that hang on one run, which a contaminated run could have set."""
    introns = jobs._introns(spark, tables_dir, release)
    return run_influence.single_run_dependence(introns, jobs._peak_observations(spark, tables_dir))


def release_transcript_matches(
    spark: SparkSession, tables_dir: str, left: str = jobs.DEFAULT_RELEASE, right: str = "r240"
) -> DataFrame:
    """Transcripts of two releases matched by their introns, to compare isoforms that each release names differently."""
    lines = inputs.all_gff_lines(spark, tables_dir)
    return isoforms.matching_transcripts(*[cat.derive_introns(materialize(gff.select_features(lines, r))) for r in (left, right)])
