"""DuckDB SQL stating what the catalog, peak and scoring jobs return.

Each constant is a complete query over the input tables registered as views
under their own names (``gff_lines``, ``sj_records``, ``sdrf_rows``,
``custom_junctions``) for the default GENCODE-style release ``g90``.  The
tests run them in DuckDB and compare with the Spark jobs; they are an
independent statement of the rules, written as set-based SQL.
"""

# Exon and CDS lines of release g90, ids from percent-decoded attributes.
_FEATURES = """
lines AS (
  SELECT DISTINCT seqname, source, type, start, "end", score, strand, phase, attributes
  FROM gff_lines
  WHERE release = 'g90' AND seqname NOT LIKE '#%' AND type IN ('exon', 'CDS')
),
features AS (
  SELECT seqname, type, start, "end", strand,
    url_decode(nullif(regexp_extract(attributes, '(?:^|;)gene_id=([^;]*)', 1), '')) AS gene_id,
    url_decode(nullif(regexp_extract(attributes, '(?:^|;)gene_name=([^;]*)', 1), '')) AS gene_name,
    url_decode(nullif(regexp_extract(attributes, '(?:^|;)gene_type=([^;]*)', 1), '')) AS gene_type,
    url_decode(nullif(regexp_extract(attributes, '(?:^|;)transcript_id=([^;]*)', 1), '')) AS transcript_id,
    url_decode(nullif(regexp_extract(attributes, '(?:^|;)exon_id=([^;]*)', 1), '')) AS exon_id,
    TRY_CAST(url_decode(nullif(regexp_extract(attributes, '(?:^|;)exon_number=([^;]*)', 1), '')) AS INTEGER)
      AS exon_number
  FROM lines
)"""

# Catalog exons and introns of protein-coding genes, from a ``features`` CTE.
_CATALOG_BODY = """,
coding AS (
  SELECT * FROM features
  WHERE gene_type = 'protein_coding' AND start IS NOT NULL AND "end" IS NOT NULL AND "end" >= start
),
exon_rows AS (SELECT * FROM coding WHERE type = 'exon'),
cds_rows AS (
  SELECT c.gene_id, c.transcript_id, c.start, c."end",
    coalesce(c.exon_number, (
      SELECT arg_min(x.exon_number, [x.start, x."end"]) FROM exon_rows x
      WHERE x.gene_id = c.gene_id AND x.transcript_id = c.transcript_id AND x.seqname = c.seqname
        AND x.start <= c.start AND c."end" <= x."end")) AS exon_number
  FROM coding c WHERE c.type = 'CDS'
),
cds_best AS (
  SELECT gene_id, transcript_id, exon_number, min([start, "end"]) AS c
  FROM cds_rows WHERE exon_number IS NOT NULL GROUP BY ALL
),
exons_labelled AS (
  SELECT e.*,
    CASE WHEN b.c IS NULL THEN 'none'
         WHEN b.c[1] = e.start AND b.c[2] = e."end" THEN 'full' ELSE 'partial' END AS cds_coverage,
    coalesce(b.c[1], e.start) AS start_cds, coalesce(b.c[2], e."end") AS end_cds
  FROM exon_rows e LEFT JOIN cds_best b
    ON e.gene_id = b.gene_id AND e.transcript_id = b.transcript_id AND e.exon_number = b.exon_number
),
exons_distinct AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY gene_id, transcript_id, start, "end"
      ORDER BY exon_number NULLS LAST, exon_id NULLS LAST, seqname NULLS LAST, strand NULLS LAST,
               gene_name NULLS LAST, cds_coverage, start_cds, end_cds) AS rk
    FROM exons_labelled)
  WHERE rk = 1
),
catalog_exons AS (
  SELECT *,
    count(*) OVER t AS nexons,
    count(*) FILTER (WHERE cds_coverage IN ('full', 'partial')) OVER t AS ncds
  FROM exons_distinct WINDOW t AS (PARTITION BY gene_id, transcript_id)
),
catalog_introns AS (
  SELECT seqname, 'intron' AS type, "end" + 1 AS start, next_start - 1 AS "end", strand,
    gene_id, gene_name, gene_type, transcript_id,
    CASE WHEN cds_coverage = 'none' OR next_coverage = 'none' THEN 'none' ELSE 'full' END AS cds_coverage,
    CASE WHEN strand = '+' THEN exon_number WHEN strand = '-' THEN next_number END AS intron_number,
    nexons, ncds
  FROM (
    SELECT *, lead(start) OVER w AS next_start, lead(exon_number) OVER w AS next_number,
      lead(cds_coverage) OVER w AS next_coverage
    FROM catalog_exons WINDOW w AS (PARTITION BY gene_id, transcript_id ORDER BY start, "end"))
  WHERE next_start IS NOT NULL AND next_start - 1 >= "end" + 1
)"""

_CATALOG = _FEATURES + _CATALOG_BODY

# Annotated rows of each run's latest delivery, labelled through the sheet.
_OBSERVATIONS = """
latest AS (SELECT sample_dir, max(file_modified) AS file_modified FROM sj_records GROUP BY sample_dir),
sheet AS (
  SELECT ena_run || '.1' AS sample_id, min(source_name) AS source_name FROM sdrf_rows GROUP BY ena_run
),
observations AS (
  SELECT s.sample_dir, s.seqname, s.start, s."end", s.unique_reads,
    split_part(h.source_name, '_', 1) AS tissue
  FROM sj_records s
  JOIN latest l ON s.sample_dir = l.sample_dir AND s.file_modified = l.file_modified
  JOIN sheet h ON h.sample_id = s.sample_dir
  WHERE s.annotated = 1
),
junction_max AS (
  SELECT seqname, start, "end", max(unique_reads) AS unique_reads FROM observations GROUP BY ALL
),
junction_peaks AS (
  SELECT o.seqname, o.start, o."end", m.unique_reads, min(o.tissue) AS tissue
  FROM observations o JOIN junction_max m USING (seqname, start, "end")
  WHERE o.unique_reads = m.unique_reads GROUP BY ALL
),
tissue_peaks AS (
  SELECT seqname, start, "end", tissue, max(unique_reads) AS unique_reads FROM observations GROUP BY ALL
)"""

_SCORES = """,
mapped AS (
  SELECT i.*, coalesce(p.unique_reads, 0) AS unique_reads, p.tissue
  FROM catalog_introns i LEFT JOIN junction_peaks p USING (seqname, start, "end")
),
means AS (
  SELECT *, avg(unique_reads) OVER g AS gm,
    avg(CASE WHEN cds_coverage = 'full' THEN unique_reads END) OVER g AS gmc
  FROM mapped WINDOW g AS (PARTITION BY gene_id)
),
ratios AS (
  SELECT *, CASE WHEN gm <> 0 THEN unique_reads / gm END AS r,
    CASE WHEN gmc <> 0 THEN unique_reads / gmc END AS rc
  FROM means
),
normalised AS (
  SELECT *,
    CASE WHEN max(r) OVER g > min(r) OVER g THEN (r - min(r) OVER g) / (max(r) OVER g - min(r) OVER g) END AS nr,
    CASE WHEN max(rc) OVER g > min(rc) OVER g THEN (rc - min(rc) OVER g) / (max(rc) OVER g - min(rc) OVER g) END
      AS nrc
  FROM ratios WINDOW g AS (PARTITION BY gene_id)
),
junction_scores AS (
  SELECT seqname, type, start, "end", strand, gene_id, gene_name, gene_type, transcript_id, cds_coverage,
    intron_number, nexons, ncds, unique_reads, tissue,
    round_even(gm, 4) AS gene_mean, round_even(gmc, 4) AS gene_mean_cds,
    round_even(r, 4) AS RNA2sj, round_even(rc, 4) AS RNA2sj_cds,
    round_even(nr, 4) AS norm_RNA2sj, round_even(nrc, 4) AS norm_RNA2sj_cds
  FROM normalised
),
weakest AS (
  SELECT * EXCLUDE (rk, eligible) FROM (
    SELECT *, row_number() OVER (PARTITION BY gene_id, transcript_id
      ORDER BY eligible DESC, unique_reads, start, "end") AS rk
    FROM (SELECT *, (cds_coverage <> 'none')
                    OR bool_and(cds_coverage = 'none') OVER (PARTITION BY gene_id, transcript_id) AS eligible
          FROM junction_scores))
  WHERE rk = 1
)"""

COVERAGE_HISTOGRAM_SQL = (
    "WITH " + _CATALOG + """
SELECT type, cds_coverage, count(*) AS n FROM (
  SELECT 'exon' AS type, cds_coverage FROM catalog_exons
  UNION ALL SELECT type, cds_coverage FROM catalog_introns)
GROUP BY ALL"""
)

CATALOG_INTRONS_SQL = "WITH " + _CATALOG + "\nSELECT * FROM catalog_introns"

SAMPLE_SHEET_LOOKUP_SQL = """
SELECT ena_run, ena_run || '.1' AS sample_id, min(source_name) AS source_name,
  split_part(min(source_name), '_', 1) AS tissue
FROM sdrf_rows GROUP BY ena_run"""

JUNCTION_PEAKS_SQL = "WITH " + _OBSERVATIONS + "\nSELECT seqname, start, \"end\", unique_reads, tissue FROM junction_peaks"

TISSUE_PEAKS_SQL = "WITH " + _OBSERVATIONS + "\nSELECT seqname, start, \"end\", tissue, unique_reads FROM tissue_peaks"

JUNCTION_SCORES_SQL = "WITH " + _CATALOG + "," + _OBSERVATIONS + _SCORES + "\nSELECT * FROM junction_scores"

WEAKEST_JUNCTION_SQL = "WITH " + _CATALOG + "," + _OBSERVATIONS + _SCORES + "\nSELECT * FROM weakest"

TRANSCRIPT_SCORES_SQL = (
    "WITH " + _CATALOG + "," + _OBSERVATIONS + _SCORES + """
SELECT seqname, gene_id, gene_name, gene_type, transcript_id, nexons, ncds, unique_reads, tissue,
  gene_mean, gene_mean_cds, RNA2sj, RNA2sj_cds, norm_RNA2sj, norm_RNA2sj_cds
FROM weakest"""
)

# --------------------------------------------------------------------------- RefSeq-style release r240

# Exon and CDS lines of r240, ids resolved through Parent links to transcript
# and gene lines; exon ids and numbers decoded from the feature ID.
_REFSEQ_FEATURES = """
lines AS (
  SELECT DISTINCT seqname, source, type, start, "end", score, strand, phase, attributes
  FROM gff_lines
  WHERE release = 'r240' AND seqname NOT LIKE '#%' AND type IN ('exon', 'CDS')
),
links AS (
  SELECT seqname, type, start, "end", strand,
    url_decode(nullif(regexp_extract(attributes, '(?:^|;)ID=([^;]*)', 1), '')) AS feature_id,
    url_decode(unnest(string_split(nullif(regexp_extract(attributes, '(?:^|;)Parent=([^;]*)', 1), ''), ','))) AS parent_id
  FROM lines
),
nodes AS (
  SELECT url_decode(nullif(regexp_extract(attributes, '(?:^|;)ID=([^;]*)', 1), '')) AS node_id,
    min(url_decode(split_part(nullif(regexp_extract(attributes, '(?:^|;)Parent=([^;]*)', 1), ''), ',', 1))) AS up,
    min(url_decode(nullif(regexp_extract(attributes, '(?:^|;)transcript_id=([^;]*)', 1), ''))) AS transcript_id,
    min(url_decode(nullif(regexp_extract(attributes, '(?:^|;)gene=([^;]*)', 1), ''))) AS gene,
    min(url_decode(nullif(regexp_extract(attributes, '(?:^|;)gene_biotype=([^;]*)', 1), ''))) AS gene_biotype
  FROM gff_lines
  WHERE release = 'r240' AND seqname NOT LIKE '#%' AND type IS NOT NULL AND type NOT IN ('exon', 'CDS')
  GROUP BY 1
  HAVING node_id IS NOT NULL
),
features AS (
  SELECT l.seqname, l.type, l.start, l."end", l.strand, g.node_id AS gene_id, g.gene AS gene_name,
    g.gene_biotype AS gene_type, t.transcript_id,
    CASE WHEN regexp_matches(l.feature_id, '^(exon|CDS)-') THEN regexp_extract(l.feature_id, '^(?:exon|CDS)-(.*)$', 1) END
      AS exon_id,
    TRY_CAST(split_part(
      CASE WHEN regexp_matches(l.feature_id, '^(exon|CDS)-') THEN regexp_extract(l.feature_id, '^(?:exon|CDS)-(.*)$', 1) END,
      '-', 2) AS INTEGER) AS exon_number
  FROM links l
  JOIN nodes t ON t.node_id = l.parent_id
  JOIN nodes g ON g.node_id = t.up
)"""

REFSEQ_FEATURES_SQL = "WITH " + _REFSEQ_FEATURES + "\nSELECT * FROM features"

REFSEQ_CATALOG_SQL = (
    "WITH " + _REFSEQ_FEATURES + _CATALOG_BODY + """
SELECT seqname, 'exon' AS type, start, "end", strand, gene_id, gene_name, gene_type, transcript_id, exon_id,
  exon_number, start_cds, end_cds, cds_coverage, NULL::INTEGER AS intron_number, nexons, ncds
FROM catalog_exons
UNION ALL
SELECT seqname, type, start, "end", strand, gene_id, gene_name, gene_type, transcript_id, NULL, NULL, NULL, NULL,
  cds_coverage, intron_number, nexons, ncds
FROM catalog_introns"""
)

ASSIGN_CDS_TO_EXON_SQL = (
    "WITH " + _REFSEQ_FEATURES + """,
exon_rows AS (SELECT * FROM features WHERE type = 'exon'),
filled AS (
  SELECT c.seqname, c.start, c."end", c.strand, c.gene_id, c.transcript_id,
    CASE WHEN c.exon_number IS NOT NULL THEN c.exon_id ELSE (
      SELECT arg_min(x.exon_id, [x.start, x."end"]) FROM exon_rows x
      WHERE x.gene_id = c.gene_id AND x.transcript_id = c.transcript_id AND x.seqname = c.seqname
        AND x.start <= c.start AND c."end" <= x."end") END AS exon_id,
    CASE WHEN c.exon_number IS NOT NULL THEN c.exon_number ELSE (
      SELECT arg_min(x.exon_number, [x.start, x."end"]) FROM exon_rows x
      WHERE x.gene_id = c.gene_id AND x.transcript_id = c.transcript_id AND x.seqname = c.seqname
        AND x.start <= c.start AND c."end" <= x."end") END AS exon_number
  FROM features c WHERE c.type = 'CDS'
)
SELECT * FROM filled"""
)

# --------------------------------------------------------------------------- GENCODE-style catalog views

_DERIVE_BODY = """,
exons AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY gene_id, transcript_id, start, "end"
      ORDER BY exon_number NULLS LAST, exon_id NULLS LAST, seqname NULLS LAST, type NULLS LAST,
               strand NULLS LAST, gene_name NULLS LAST, gene_type NULLS LAST) AS rk
    FROM features WHERE type = 'exon' AND gene_id IS NOT NULL AND transcript_id IS NOT NULL
      AND start IS NOT NULL AND "end" IS NOT NULL AND "end" >= start)
  WHERE rk = 1
),
derived AS (
SELECT seqname, "end" + 1 AS start, next_start - 1 AS "end", strand, gene_id, gene_type, transcript_id,
  CASE WHEN strand = '+' THEN exon_number WHEN strand = '-' THEN next_number END AS intron_number
FROM (SELECT *, lead(start) OVER w AS next_start, lead(exon_number) OVER w AS next_number
      FROM exons WINDOW w AS (PARTITION BY gene_id, transcript_id ORDER BY start, "end"))
WHERE next_start IS NOT NULL AND next_start - 1 >= "end" + 1
)"""

DERIVE_INTRONS_SQL = "WITH " + _FEATURES + _DERIVE_BODY + "\nSELECT * FROM derived"

TRANSCRIPT_EXON_COUNTS_SQL = (
    "WITH " + _CATALOG + """
SELECT e.gene_id, e.transcript_id, e.nexons, e.ncds,
  count(i.start) AS nintrons, count(i.start) FILTER (WHERE i.cds_coverage = 'full') AS coding_introns
FROM (SELECT DISTINCT gene_id, transcript_id, nexons, ncds FROM catalog_exons) e
LEFT JOIN catalog_introns i USING (gene_id, transcript_id)
GROUP BY ALL"""
)

# --------------------------------------------------------------------------- scores from other peak tables

GENE_MEAN_READS_SQL = (
    "WITH " + _CATALOG + "," + _OBSERVATIONS + _SCORES + """
SELECT gene_id, round_even(avg(unique_reads), 4) AS gene_mean,
  round_even(avg(unique_reads) FILTER (WHERE cds_coverage = 'full'), 4) AS gene_mean_cds,
  count(*) AS intron_rows, count(*) FILTER (WHERE cds_coverage = 'full') AS full_rows
FROM mapped GROUP BY gene_id"""
)

# Labelled file: peaks over rows with a read count; the smallest non-null
# tissue reaching the maximum.
_LABELLED_PEAKS = """
labelled AS (SELECT seqname, start, "end", unique_reads, tissue FROM custom_junctions WHERE unique_reads IS NOT NULL),
labelled_max AS (SELECT seqname, start, "end", max(unique_reads) AS unique_reads FROM labelled GROUP BY ALL),
junction_peaks AS (
  SELECT m.seqname, m.start, m."end", m.unique_reads, min(l.tissue) AS tissue
  FROM labelled_max m JOIN labelled l
    ON l.seqname = m.seqname AND l.start = m.start AND l."end" = m."end" AND l.unique_reads = m.unique_reads
  GROUP BY ALL
)"""

SCORE_LABELLED_JUNCTIONS_SQL = "WITH " + _CATALOG + "," + _LABELLED_PEAKS + _SCORES + "\nSELECT * FROM junction_scores"

LABELLED_TRANSCRIPT_SCORES_SQL = (
    "WITH " + _CATALOG + "," + _LABELLED_PEAKS + _SCORES + """
SELECT seqname, gene_id, gene_name, gene_type, transcript_id, nexons, ncds, unique_reads, tissue,
  gene_mean, gene_mean_cds, RNA2sj, RNA2sj_cds, norm_RNA2sj, norm_RNA2sj_cds
FROM weakest"""
)

# Position-only peaks: keyed by (start, end); smallest tissue, then seqname,
# among observations reaching the maximum.  An intron keeps the reads only
# when the winner's seqname is its own.
_POSITION_PEAKS = """,
position_max AS (SELECT start, "end", max(unique_reads) AS unique_reads FROM observations GROUP BY ALL),
position_peaks AS (
  SELECT m.start, m."end", arg_min(o.seqname, [o.tissue, o.seqname]) AS seqname, m.unique_reads,
    min(o.tissue) AS tissue
  FROM position_max m JOIN observations o
    ON o.start = m.start AND o."end" = m."end" AND o.unique_reads = m.unique_reads
  GROUP BY ALL
)"""

POSITION_PEAKS_SQL = (
    "WITH " + _OBSERVATIONS + _POSITION_PEAKS + "\nSELECT start, \"end\", seqname, unique_reads, tissue FROM position_peaks"
)

POSITION_TRANSCRIPT_SCORES_SQL = (
    "WITH " + _CATALOG + "," + _OBSERVATIONS + _POSITION_PEAKS + _SCORES.replace(
        "FROM catalog_introns i LEFT JOIN junction_peaks p USING (seqname, start, \"end\")",
        "FROM catalog_introns i LEFT JOIN position_peaks p ON p.start = i.start AND p.\"end\" = i.\"end\" AND p.seqname = i.seqname",
    ) + """
SELECT seqname, gene_id, gene_name, gene_type, transcript_id, nexons, ncds, unique_reads, tissue,
  gene_mean, gene_mean_cds, RNA2sj, RNA2sj_cds, norm_RNA2sj, norm_RNA2sj_cds
FROM weakest"""
)

# --------------------------------------------------------------------------- junction files and reports

_CURRENT = """
latest_delivery AS (SELECT sample_dir, max(file_modified) AS file_modified FROM sj_records GROUP BY sample_dir),
current_rows AS (
  SELECT DISTINCT s.* FROM sj_records s
  JOIN latest_delivery l ON s.sample_dir = l.sample_dir AND s.file_modified = l.file_modified
)"""

SCAN_STAR_JUNCTIONS_SQL = (
    "WITH " + _CURRENT + """
SELECT sample_dir, seqname, start, "end", nstrand, intron_motif, annotated, unique_reads, multimapping_reads, overhang
FROM current_rows"""
)

JUNCTION_MOTIF_SUMMARY_SQL = (
    "WITH " + _CURRENT + """
SELECT intron_motif, annotated, count(*) AS rows, count(DISTINCT (seqname, start, "end")) AS junctions,
  sum(unique_reads)::BIGINT AS unique_reads_total, sum(multimapping_reads)::BIGINT AS multimapping_reads_total
FROM current_rows GROUP BY ALL"""
)

MULTIMAPPING_HEAVY_JUNCTIONS_SQL = (
    "WITH " + _CURRENT + """
SELECT seqname, start, "end", sum(unique_reads)::BIGINT AS total_unique_reads,
  sum(multimapping_reads)::BIGINT AS total_multimapping_reads,
  count(DISTINCT sample_dir) FILTER (WHERE unique_reads + multimapping_reads > 0) AS samples,
  max(annotated)::INTEGER AS annotated
FROM current_rows GROUP BY ALL
HAVING sum(multimapping_reads) > sum(unique_reads)"""
)

JUNCTION_SAMPLE_SUPPORT_SQL = (
    "WITH " + _CURRENT + """,
sheet AS (
  SELECT ena_run || '.1' AS sample_id, split_part(min(source_name), '_', 1) AS tissue FROM sdrf_rows GROUP BY ena_run
)
SELECT c.seqname, c.start, c."end",
  count(DISTINCT c.sample_dir) FILTER (WHERE c.unique_reads > 0) AS samples,
  count(DISTINCT h.tissue) FILTER (WHERE c.unique_reads > 0) AS tissues,
  sum(c.unique_reads)::BIGINT AS total_unique_reads, sum(c.multimapping_reads)::BIGINT AS total_multimapping_reads,
  max(c.unique_reads) AS max_unique_reads, max(c.annotated)::INTEGER AS annotated
FROM current_rows c JOIN sheet h ON h.sample_id = c.sample_dir
GROUP BY ALL"""
)

NOVEL_JUNCTIONS_SQL = (
    "WITH " + _CURRENT + ", derived_g90 AS (" + DERIVE_INTRONS_SQL + """),
per_junction AS (
  SELECT seqname, start, "end", max(annotated) AS any_annotated,
    count(DISTINCT sample_dir) FILTER (WHERE unique_reads > 0) AS samples,
    max(unique_reads) AS max_unique_reads, sum(unique_reads)::BIGINT AS total_unique_reads
  FROM current_rows GROUP BY ALL
)
SELECT p.seqname, p.start, p."end", p.samples, p.max_unique_reads, p.total_unique_reads
FROM per_junction p
WHERE p.any_annotated = 0
  AND NOT EXISTS (SELECT 1 FROM derived_g90 d WHERE d.seqname = p.seqname AND d.start = p.start AND d."end" = p."end")"""
)

SAMPLE_JUNCTION_STATS_SQL = (
    "WITH " + _CURRENT + """,
sheet AS (
  SELECT ena_run || '.1' AS sample_id, split_part(min(source_name), '_', 1) AS tissue FROM sdrf_rows GROUP BY ena_run
),
runs AS (
  SELECT sample_dir, count(DISTINCT file_modified) AS deliveries, max(file_modified) AS latest
  FROM sj_records GROUP BY sample_dir
),
figures AS (
  SELECT sample_dir, count(*) AS rows, count(*) FILTER (WHERE annotated = 1) AS annotated_rows,
    count(*) FILTER (WHERE unique_reads = 0) AS zero_unique_rows,
    sum(unique_reads)::BIGINT AS unique_reads_total, sum(multimapping_reads)::BIGINT AS multimapping_reads_total
  FROM current_rows GROUP BY sample_dir
)
SELECT r.sample_dir, h.tissue, r.deliveries, r.latest, f.rows, f.annotated_rows, f.zero_unique_rows,
  f.unique_reads_total, f.multimapping_reads_total, f.annotated_rows / f.rows AS annotated_fraction
FROM runs r JOIN figures f USING (sample_dir) LEFT JOIN sheet h ON h.sample_id = r.sample_dir"""
)

DISTINCT_JUNCTIONS_PER_TISSUE_SQL = (
    "WITH " + _CURRENT + """,
sheet AS (
  SELECT ena_run || '.1' AS sample_id, split_part(min(source_name), '_', 1) AS tissue FROM sdrf_rows GROUP BY ena_run
)
SELECT h.tissue, count(DISTINCT c.sample_dir) AS runs, count(DISTINCT (c.seqname, c.start, c."end")) AS distinct_junctions,
  sum(c.unique_reads)::BIGINT AS unique_reads_total
FROM current_rows c JOIN sheet h ON h.sample_id = c.sample_dir
WHERE c.annotated = 1 AND c.unique_reads > 0
GROUP BY h.tissue"""
)

TOP_JUNCTIONS_PER_TISSUE_SQL = (
    "WITH " + _OBSERVATIONS + """
SELECT tissue, seqname, start, "end", unique_reads, rank::INTEGER AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY tissue ORDER BY unique_reads DESC) AS rank FROM tissue_peaks)
WHERE rank <= 10"""
)

REDELIVERY_CHANGES_SQL = """
WITH deliveries AS (
  SELECT sample_dir, file_modified,
    row_number() OVER (PARTITION BY sample_dir ORDER BY file_modified DESC) AS rk
  FROM (SELECT DISTINCT sample_dir, file_modified FROM sj_records)
),
pairs AS (SELECT * FROM deliveries WHERE sample_dir IN (SELECT sample_dir FROM deliveries WHERE rk = 2) AND rk <= 2),
per_delivery AS (
  SELECT s.sample_dir, s.seqname, s.start, s."end", p.rk, max(s.unique_reads) AS reads
  FROM sj_records s JOIN pairs p ON p.sample_dir = s.sample_dir AND p.file_modified = s.file_modified
  GROUP BY ALL
),
latest AS (SELECT * FROM per_delivery WHERE rk = 1),
previous AS (SELECT * FROM per_delivery WHERE rk = 2)
SELECT coalesce(l.sample_dir, p.sample_dir) AS sample_dir, coalesce(l.seqname, p.seqname) AS seqname,
  coalesce(l.start, p.start) AS start, coalesce(l."end", p."end") AS "end",
  p.reads AS previous_unique_reads, l.reads AS latest_unique_reads
FROM latest l FULL OUTER JOIN previous p
  ON l.sample_dir = p.sample_dir AND l.seqname = p.seqname AND l.start = p.start AND l."end" = p."end"
WHERE l.reads IS DISTINCT FROM p.reads OR l.sample_dir IS NULL OR p.sample_dir IS NULL"""

LABELLED_TISSUE_VARIANTS_SQL = """
WITH labels AS (SELECT tissue, count(*) AS rows FROM custom_junctions GROUP BY tissue),
normed AS (SELECT tissue, rows, lower(regexp_replace(tissue, '^\\s+|\\s+$', '', 'g')) AS normalised FROM labels)
SELECT tissue, rows, normalised,
  CASE WHEN tissue IS NULL THEN 1 ELSE count(tissue) OVER (PARTITION BY normalised) END AS variants
FROM normed"""

RELEASE_INTRON_DIFF_SQL = """
WITH g90 AS (""" + DERIVE_INTRONS_SQL + """),
r240 AS (""" + "WITH " + _REFSEQ_FEATURES + _DERIVE_BODY + "\nSELECT * FROM derived" + """),
positions AS (
  SELECT DISTINCT seqname, start, "end", 'g90' AS only_in FROM g90
  UNION ALL SELECT DISTINCT seqname, start, "end", 'r240' AS only_in FROM r240
)
SELECT seqname, start, "end", min(only_in) AS only_in FROM positions GROUP BY ALL HAVING count(*) = 1"""

# --------------------------------------------------------------------------- catalog tables and scoring views

SELECT_FEATURES_SQL = "WITH " + _FEATURES + "\nSELECT * FROM features"

CATALOG_EXONS_SQL = (
    "WITH " + _CATALOG + """
SELECT seqname, 'exon' AS type, start, "end", strand, gene_id, gene_name, gene_type, transcript_id, exon_id,
  exon_number, start_cds, end_cds, cds_coverage, nexons, ncds
FROM catalog_exons"""
)

BUILD_INTRON_CATALOG_SQL = (
    "WITH " + _CATALOG + """
SELECT seqname, 'exon' AS type, start, "end", strand, gene_id, gene_name, gene_type, transcript_id, exon_id,
  exon_number, start_cds, end_cds, cds_coverage, NULL::INTEGER AS intron_number, nexons, ncds
FROM catalog_exons
UNION ALL
SELECT seqname, type, start, "end", strand, gene_id, gene_name, gene_type, transcript_id, NULL, NULL, NULL, NULL,
  cds_coverage, intron_number, nexons, ncds
FROM catalog_introns"""
)

SAMPLE_OBSERVATIONS_SQL = (
    "WITH " + _CURRENT + """,
sheet AS (
  SELECT ena_run || '.1' AS sample_id, split_part(min(source_name), '_', 1) AS tissue FROM sdrf_rows GROUP BY ena_run
)
SELECT c.sample_dir, c.seqname, c.start, c."end", c.unique_reads, h.tissue
FROM current_rows c JOIN sheet h ON h.sample_id = c.sample_dir
WHERE c.annotated = 1"""
)

MAP_JUNCTIONS_SQL = "WITH " + _CATALOG + "," + _OBSERVATIONS + _SCORES + "\nSELECT * FROM mapped"

ELIGIBLE_JUNCTIONS_SQL = (
    "WITH " + _CATALOG + "," + _OBSERVATIONS + _SCORES + """
SELECT gene_id, transcript_id, start, "end", cds_coverage, unique_reads,
  (cds_coverage <> 'none') OR bool_and(cds_coverage = 'none') OVER (PARTITION BY gene_id, transcript_id) AS eligible
FROM junction_scores"""
)

UNOBSERVED_CODING_INTRONS_SQL = (
    "WITH " + _CATALOG + "," + _OBSERVATIONS + _SCORES + """
SELECT seqname, start, "end", gene_id, count(DISTINCT transcript_id) AS transcripts
FROM mapped WHERE cds_coverage = 'full' AND unique_reads = 0 GROUP BY ALL"""
)

GENE_SUPPORT_SUMMARY_SQL = (
    "WITH " + _CATALOG + "," + _OBSERVATIONS + _SCORES + """
SELECT s.gene_id, min(s.gene_name) AS gene_name, count(DISTINCT s.transcript_id) AS transcripts,
  count(DISTINCT (s.seqname, s.start, s."end")) AS distinct_introns,
  count(DISTINCT (s.seqname, s.start, s."end")) FILTER (WHERE s.unique_reads > 0) AS observed_introns,
  min(s.gene_mean) AS gene_mean, min(s.gene_mean_cds) AS gene_mean_cds,
  (SELECT min(w.norm_RNA2sj_cds) FROM weakest w WHERE w.gene_id = s.gene_id) AS min_norm_RNA2sj_cds
FROM junction_scores s GROUP BY s.gene_id"""
)

LOW_SUPPORT_TRANSCRIPTS_SQL = (
    "WITH " + _CATALOG + "," + _OBSERVATIONS + _SCORES + """
SELECT seqname, gene_id, gene_name, gene_type, transcript_id, nexons, ncds, unique_reads, tissue,
  gene_mean, gene_mean_cds, RNA2sj, RNA2sj_cds, norm_RNA2sj, norm_RNA2sj_cds
FROM weakest WHERE RNA2sj_cds IS NOT NULL AND RNA2sj_cds < 0.25"""
)

GENE_TISSUE_MEAN_READS_SQL = (
    "WITH " + _CATALOG + "," + _OBSERVATIONS + """,
tissues AS (SELECT DISTINCT tissue FROM observations),
per_tissue AS (
  SELECT i.gene_id, t.tissue, i.cds_coverage, coalesce(p.unique_reads, 0) AS unique_reads
  FROM catalog_introns i CROSS JOIN tissues t
  LEFT JOIN tissue_peaks p ON p.seqname = i.seqname AND p.start = i.start AND p."end" = i."end" AND p.tissue = t.tissue
)
SELECT gene_id, tissue, round_even(avg(unique_reads), 4) AS gene_mean,
  round_even(avg(unique_reads) FILTER (WHERE cds_coverage = 'full'), 4) AS gene_mean_cds,
  count(*) FILTER (WHERE unique_reads > 0) AS observed_rows
FROM per_tissue GROUP BY ALL"""
)

TRANSCRIPT_SCORES_PER_TISSUE_SQL = (
    "WITH " + _CATALOG + "," + _OBSERVATIONS + """,
tissues AS (SELECT DISTINCT tissue FROM observations),
mapped AS (
  SELECT i.*, t.tissue, coalesce(p.unique_reads, 0) AS unique_reads
  FROM catalog_introns i CROSS JOIN tissues t
  LEFT JOIN tissue_peaks p ON p.seqname = i.seqname AND p.start = i.start AND p."end" = i."end" AND p.tissue = t.tissue
),
means AS (
  SELECT *, avg(unique_reads) OVER g AS gm, avg(CASE WHEN cds_coverage = 'full' THEN unique_reads END) OVER g AS gmc
  FROM mapped WINDOW g AS (PARTITION BY gene_id, tissue)
),
ratios AS (
  SELECT *, CASE WHEN gm <> 0 THEN unique_reads / gm END AS r, CASE WHEN gmc <> 0 THEN unique_reads / gmc END AS rc
  FROM means
),
normalised AS (
  SELECT *,
    CASE WHEN max(r) OVER g > min(r) OVER g THEN (r - min(r) OVER g) / (max(r) OVER g - min(r) OVER g) END AS nr,
    CASE WHEN max(rc) OVER g > min(rc) OVER g THEN (rc - min(rc) OVER g) / (max(rc) OVER g - min(rc) OVER g) END AS nrc
  FROM ratios WINDOW g AS (PARTITION BY gene_id, tissue)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY gene_id, transcript_id, tissue
    ORDER BY eligible DESC, unique_reads, start, "end") AS rk
  FROM (SELECT *, (cds_coverage <> 'none')
          OR bool_and(cds_coverage = 'none') OVER (PARTITION BY gene_id, transcript_id, tissue) AS eligible
        FROM normalised)
)
SELECT seqname, gene_id, gene_name, gene_type, transcript_id, nexons, ncds, unique_reads, tissue,
  round_even(gm, 4) AS gene_mean, round_even(gmc, 4) AS gene_mean_cds, round_even(r, 4) AS RNA2sj,
  round_even(rc, 4) AS RNA2sj_cds, round_even(nr, 4) AS norm_RNA2sj, round_even(nrc, 4) AS norm_RNA2sj_cds,
  start, "end", intron_number
FROM ranked WHERE rk = 1"""
)

ORDERED_SCORE_EXPORT_SQL = (
    "WITH " + _CATALOG + "," + _OBSERVATIONS + _SCORES + """
SELECT row_number() OVER (ORDER BY seqname, gene_id, transcript_id, norm_RNA2sj_cds DESC NULLS LAST) AS row_order,
  seqname, gene_id, gene_name, gene_type, transcript_id, nexons, ncds, unique_reads, tissue,
  gene_mean, gene_mean_cds, RNA2sj, RNA2sj_cds, norm_RNA2sj, norm_RNA2sj_cds
FROM weakest"""
)

# --------------------------------------------------------------------------- validation, summaries, structure

REFSEQ_EXON_IDS_SQL = """
WITH ids AS (
  SELECT url_decode(nullif(regexp_extract(attributes, '(?:^|;)ID=([^;]*)', 1), '')) AS feature_id, type, start, "end"
  FROM gff_lines WHERE release = 'r240' AND seqname NOT LIKE '#%' AND type IN ('exon', 'CDS')
)
SELECT feature_id, type, start, "end",
  CASE WHEN regexp_matches(feature_id, '^(exon|CDS)-') THEN regexp_extract(feature_id, '^(?:exon|CDS)-(.*)$', 1) END
    AS exon_id,
  TRY_CAST(split_part(
    CASE WHEN regexp_matches(feature_id, '^(exon|CDS)-') THEN regexp_extract(feature_id, '^(?:exon|CDS)-(.*)$', 1) END,
    '-', 2) AS INTEGER) AS exon_number
FROM ids"""

LABELLED_OBSERVATIONS_SQL = 'SELECT seqname, start, "end", unique_reads, tissue FROM custom_junctions'

SHEET_CONSISTENCY_SQL = """
WITH sheet_dirs AS (SELECT DISTINCT ena_run, ena_run || '.1' AS sample_dir FROM sdrf_rows),
run_dirs AS (SELECT DISTINCT sample_dir FROM sj_records),
layouts AS (
  SELECT ena_run,
    count(*) FILTER (WHERE library_layout = 'PAIRED') AS paired_rows,
    list(DISTINCT read_index ORDER BY read_index) FILTER (WHERE library_layout = 'PAIRED' AND read_index IS NOT NULL)
      AS paired_idx,
    count(*) FILTER (WHERE library_layout = 'PAIRED' AND read_index IS NULL) AS paired_null_idx,
    count(DISTINCT fastq_uri) FILTER (WHERE library_layout = 'SINGLE') AS single_uris
  FROM sdrf_rows GROUP BY ena_run
)
SELECT DISTINCT run, problem FROM (
  SELECT ena_run AS run, 'conflicting_source_name' AS problem FROM sdrf_rows
  GROUP BY ena_run HAVING count(DISTINCT source_name) > 1
  UNION ALL
  SELECT ena_run, 'repeated_row' FROM sdrf_rows
  GROUP BY source_name, ena_run, organism_part, individual, sex, age, library_layout, read_index, fastq_uri, assay_name
  HAVING count(*) > 1
  UNION ALL
  SELECT ena_run, 'layout_mismatch' FROM layouts
  WHERE (paired_rows > 0 AND (coalesce(paired_idx, []) <> [1, 2] OR paired_null_idx > 0)) OR single_uris > 1
  UNION ALL
  SELECT ena_run, 'no_junction_file' FROM sheet_dirs WHERE sample_dir NOT IN (SELECT sample_dir FROM run_dirs)
  UNION ALL
  SELECT regexp_replace(sample_dir, '\\.1$', ''), 'no_sheet_row' FROM run_dirs
  WHERE sample_dir NOT IN (SELECT sample_dir FROM sheet_dirs)
)"""

JUNCTION_FILE_VALIDATION_SQL = """
WITH latest AS (SELECT sample_dir, max(file_modified) AS file_modified FROM sj_records GROUP BY sample_dir),
known AS (SELECT DISTINCT ena_run || '.1' AS sample_dir FROM sdrf_rows),
flagged AS (
  SELECT s.sample_dir,
    s.file_modified < l.file_modified AS superseded,
    s.start < 1 OR s."end" < s.start AS bad_bounds,
    s.nstrand NOT BETWEEN 0 AND 2 OR s.intron_motif NOT BETWEEN 0 AND 6 OR s.annotated NOT IN (0, 1) AS bad_code,
    s.unique_reads < 0 OR s.multimapping_reads < 0 OR s.overhang < 0 AS negative_count,
    (s.intron_motif = 0 AND s.nstrand <> 0) OR (s.intron_motif IN (1, 3, 5) AND s.nstrand <> 1)
      OR (s.intron_motif IN (2, 4, 6) AND s.nstrand <> 2) AS strand_motif_conflict,
    s.sample_dir NOT IN (SELECT sample_dir FROM known) AS unknown_sample
  FROM sj_records s JOIN latest l USING (sample_dir)
),
repeats AS (
  SELECT sample_dir, sum(n - 1) AS extra FROM (
    SELECT sample_dir, count(*) AS n FROM sj_records
    GROUP BY sample_dir, seqname, start, "end", nstrand, intron_motif, annotated, unique_reads, multimapping_reads,
      overhang, file_modified)
  WHERE n > 1 GROUP BY sample_dir
)
SELECT sample_dir, problem, rows::BIGINT AS rows FROM (
  SELECT sample_dir, 'superseded' AS problem, count(*) AS rows FROM flagged WHERE superseded GROUP BY 1
  UNION ALL SELECT sample_dir, 'repeated_row', extra FROM repeats
  UNION ALL SELECT sample_dir, 'bad_bounds', count(*) FROM flagged WHERE bad_bounds GROUP BY 1
  UNION ALL SELECT sample_dir, 'bad_code', count(*) FROM flagged WHERE bad_code GROUP BY 1
  UNION ALL SELECT sample_dir, 'negative_count', count(*) FROM flagged WHERE negative_count GROUP BY 1
  UNION ALL SELECT sample_dir, 'strand_motif_conflict', count(*) FROM flagged WHERE strand_motif_conflict GROUP BY 1
  UNION ALL SELECT sample_dir, 'unknown_sample', count(*) FROM flagged WHERE unknown_sample GROUP BY 1
)
WHERE rows > 0"""

ANNOTATION_VALIDATION_SQL = """
WITH rel AS (SELECT * FROM gff_lines WHERE release = 'g90'),
feat AS (SELECT *, row_number() OVER () AS ln FROM rel WHERE seqname NOT LIKE '#%'),
transcript_ids AS (
  SELECT DISTINCT url_decode(nullif(regexp_extract(attributes, '(?:^|;)ID=([^;]*)', 1), '')) AS id FROM feat
  WHERE type NOT IN ('gene', 'exon', 'CDS', 'five_prime_UTR', 'three_prime_UTR', 'UTR', 'start_codon', 'stop_codon')
    AND nullif(regexp_extract(attributes, '(?:^|;)Parent=([^;]*)', 1), '') IS NOT NULL
),
links AS (
  SELECT ln, type, seqname, start, "end",
    url_decode(unnest(string_split(nullif(regexp_extract(attributes, '(?:^|;)Parent=([^;]*)', 1), ''), ','))) AS parent
  FROM feat WHERE type IN ('exon', 'CDS')
),
with_parent AS (SELECT DISTINCT l.ln FROM links l JOIN transcript_ids t ON t.id = l.parent),
contained AS (
  SELECT DISTINCT c.ln FROM links c JOIN links e
    ON e.type = 'exon' AND e.parent = c.parent AND e.seqname = c.seqname AND e.start <= c.start AND c."end" <= e."end"
  WHERE c.type = 'CDS'
)
SELECT problem, lines::BIGINT AS lines FROM (
  SELECT 'comment' AS problem, count(*) AS lines FROM rel WHERE seqname LIKE '#%'
  UNION ALL SELECT 'repeated_line', sum(n - 1) FROM (
    SELECT count(*) AS n FROM feat GROUP BY seqname, source, type, start, "end", score, strand, phase, attributes)
    WHERE n > 1
  UNION ALL SELECT 'bad_bounds', count(*) FROM feat WHERE start IS NULL OR "end" IS NULL OR start < 1 OR "end" < start
  UNION ALL SELECT 'bad_strand', count(*) FROM feat WHERE strand IS NULL OR strand NOT IN ('+', '-', '.')
  UNION ALL SELECT 'missing_parent', count(*) FROM feat WHERE type IN ('exon', 'CDS') AND ln NOT IN (SELECT ln FROM with_parent)
  UNION ALL SELECT 'cds_outside_exon', count(*) FROM feat WHERE type = 'CDS' AND ln NOT IN (SELECT ln FROM contained)
)
WHERE lines > 0"""

RUN_SUMMARY_SQL = (
    "WITH " + _CATALOG + "," + _CURRENT + """,
sheet_runs AS (
  SELECT ena_run || '.1' AS sample_id, split_part(min(source_name), '_', 1) AS tissue FROM sdrf_rows GROUP BY ena_run
),
observations AS (
  SELECT c.sample_dir, c.seqname, c.start, c."end", c.unique_reads, h.tissue
  FROM current_rows c JOIN sheet_runs h ON h.sample_id = c.sample_dir WHERE c.annotated = 1
),
junction_max AS (SELECT seqname, start, "end", max(unique_reads) AS unique_reads FROM observations GROUP BY ALL),
junction_peaks AS (
  SELECT o.seqname, o.start, o."end", m.unique_reads, min(o.tissue) AS tissue
  FROM observations o JOIN junction_max m USING (seqname, start, "end")
  WHERE o.unique_reads = m.unique_reads GROUP BY ALL
),
tissue_peaks AS (SELECT seqname, start, "end", tissue, max(unique_reads) AS unique_reads FROM observations GROUP BY ALL)
""" + _SCORES + """
SELECT
  (SELECT count(*) FROM features) AS features,
  (SELECT count(*) FROM catalog_exons) AS catalog_exons,
  (SELECT count(*) FROM catalog_introns) AS catalog_introns,
  (SELECT count(DISTINCT sample_dir) FROM observations) AS samples,
  (SELECT count(*) FROM observations) AS observations,
  (SELECT count(*) FROM junction_peaks) AS junction_peaks,
  (SELECT round_even(avg(unique_reads), 3) FROM junction_peaks) AS mean_peak_reads,
  (SELECT count(*) FROM tissue_peaks) AS tissue_peaks,
  (SELECT round_even(avg(unique_reads), 3) FROM tissue_peaks) AS mean_tissue_peak_reads,
  (SELECT count(*) FROM junction_scores) AS junction_scores,
  (SELECT count(*) FROM weakest) AS transcript_scores"""
)

GENE_LOCUS_GROUPS_SQL = (
    "WITH " + _FEATURES + """,
spans AS (
  SELECT gene_id, min(seqname) AS seqname, min(strand) AS strand, min(start) AS start, max("end") AS "end"
  FROM features
  WHERE type = 'exon' AND gene_id IS NOT NULL AND start IS NOT NULL AND "end" IS NOT NULL GROUP BY gene_id
),
opened AS (
  SELECT *, CASE WHEN start <= max("end") OVER (PARTITION BY seqname, strand ORDER BY start, "end", gene_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS new_locus
  FROM spans
),
loci AS (
  SELECT *, sum(new_locus) OVER (PARTITION BY seqname, strand ORDER BY start, "end", gene_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS locus
  FROM opened
)
SELECT gene_id, seqname, strand,
  min(start) OVER l AS locus_start, max("end") OVER l AS locus_end, count(*) OVER l AS locus_genes
FROM loci WINDOW l AS (PARTITION BY seqname, strand, locus)"""
)

STREAMING_DAILY_DELIVERIES_SQL = """
WITH deliveries AS (
  SELECT sample_dir, file_modified, count(*) AS rows, sum(unique_reads) AS reads FROM sj_records GROUP BY ALL
),
tagged AS (
  SELECT *, file_modified > min(file_modified) OVER (PARTITION BY sample_dir) AS redelivery FROM deliveries
)
SELECT CAST(file_modified AS DATE) AS day, count(*) AS deliveries, count(DISTINCT sample_dir) AS runs,
  count(*) FILTER (WHERE redelivery) AS redeliveries, sum(rows)::BIGINT AS rows,
  sum(reads)::BIGINT AS unique_reads_total
FROM tagged GROUP BY 1"""

# Feature lines with their attribute map: pairs split on ';', key and value at the
# first '=', empty pairs skipped, values percent-decoded, first value of a key wins.
SCAN_GFF3_SQL = """
WITH f AS (
  SELECT seqname, source, type, start, "end", score, strand, phase, attributes FROM gff_lines
  WHERE release = 'g90' AND seqname NOT LIKE '#%' AND type IS NOT NULL
),
e AS (
  SELECT *, list_transform(list_filter(string_split(attributes, ';'), lambda x: x <> ''),
    lambda x: {'k': CASE WHEN strpos(x, '=') > 0 THEN split_part(x, '=', 1) ELSE x END,
               'v': CASE WHEN strpos(x, '=') > 0 THEN url_decode(x[strpos(x, '=') + 1:]) END}) AS entries
  FROM f
)
SELECT seqname, source, type, start, "end", score, strand, phase,
  map_from_entries(list_filter(entries, lambda x, i: list_position(list_transform(entries, lambda y: y.k), x.k) = i))
    AS attrs
FROM e"""

SPLICE_SITE_USAGE_SQL = "WITH " + _OBSERVATIONS + """,
sums AS (
  SELECT *, sum(unique_reads) OVER (PARTITION BY tissue, seqname, start) AS at_start,
    sum(unique_reads) OVER (PARTITION BY tissue, seqname, "end") AS at_end
  FROM tissue_peaks
)
SELECT tissue, seqname, start, "end", unique_reads, unique_reads / nullif(at_start, 0) AS start_usage,
  unique_reads / nullif(at_end, 0) AS end_usage, unique_reads / nullif(at_start + at_end - unique_reads, 0) AS usage
FROM sums"""

EXON_SKIPPING_EVENTS_SQL = f"""
WITH reads AS (
  SELECT seqname, start, "end", tissue, sum(unique_reads)::BIGINT AS n FROM ({SAMPLE_OBSERVATIONS_SQL})
  GROUP BY ALL HAVING sum(unique_reads) > 0
),
used AS (SELECT DISTINCT seqname, start, "end" FROM reads),
events AS (
  SELECT DISTINCT e.seqname, e.start AS exon_start, e."end" AS exon_end, s.start AS skip_start, s."end" AS skip_end
  FROM ({SELECT_FEATURES_SQL}) e
  JOIN used b ON b.seqname = e.seqname AND b."end" = e.start - 1
  JOIN used a ON a.seqname = e.seqname AND a.start = e."end" + 1
  JOIN used s ON s.seqname = e.seqname AND s.start = b.start AND s."end" = a."end"
  WHERE e.type = 'exon'
),
counts AS (
  SELECT v.*, r.tissue,
    coalesce(sum(r.n) FILTER (r.start <> v.skip_start OR r."end" <> v.skip_end), 0)::BIGINT AS inclusion_reads,
    coalesce(sum(r.n) FILTER (r.start = v.skip_start AND r."end" = v.skip_end), 0)::BIGINT AS skipping_reads
  FROM events v JOIN reads r ON r.seqname = v.seqname AND (
    (r.start = v.skip_start AND r."end" IN (v.exon_start - 1, v.skip_end))
    OR (r.start = v.exon_end + 1 AND r."end" = v.skip_end))
  GROUP BY ALL
)
SELECT *, (inclusion_reads / 2) / (inclusion_reads / 2 + skipping_reads) AS inclusion FROM counts"""

NOVEL_JUNCTION_GENES_SQL = f"""
WITH introns AS (SELECT DISTINCT seqname, start, "end", gene_id FROM ({DERIVE_INTRONS_SQL})),
spans AS (
  SELECT seqname, gene_id, min(start) AS lo, max("end") AS hi FROM ({SELECT_FEATURES_SQL})
  WHERE type = 'exon' AND gene_id IS NOT NULL GROUP BY ALL
),
novel AS (
  SELECT n.*, EXISTS (SELECT 1 FROM introns i WHERE i.seqname = n.seqname AND i.start = n.start) AS s,
    EXISTS (SELECT 1 FROM introns i WHERE i.seqname = n.seqname AND i."end" = n."end") AS e
  FROM ({NOVEL_JUNCTIONS_SQL}) n
),
genes AS (
  SELECT n.seqname, n.start, n."end", i.gene_id FROM novel n JOIN introns i ON i.seqname = n.seqname AND i.start = n.start
  UNION SELECT n.seqname, n.start, n."end", i.gene_id FROM novel n JOIN introns i ON i.seqname = n.seqname AND i."end" = n."end"
  UNION SELECT n.seqname, n.start, n."end", g.gene_id FROM novel n
    JOIN spans g ON g.seqname = n.seqname AND g.lo <= n.start AND g.hi >= n."end" WHERE NOT n.s AND NOT n.e
),
lists AS (SELECT seqname, start, "end", list_sort(list(gene_id)) AS gene_ids FROM genes GROUP BY ALL)
SELECT n.seqname, n.start, n."end",
  CASE WHEN s AND e THEN 'both' WHEN s THEN 'start' WHEN e THEN 'end' ELSE 'none' END AS known_sites,
  coalesce(gene_ids, []) AS gene_ids, samples, total_unique_reads
FROM novel n LEFT JOIN lists l ON l.seqname = n.seqname AND l.start = n.start AND l."end" = n."end"
"""


def _release_scores(release: str) -> str:
    """Weakest junctions of a release in either annotation table, with peaks over all current rows."""
    features = _FEATURES.replace("FROM gff_lines", "FROM (FROM gff_lines UNION ALL BY NAME FROM gff_next_lines)")
    return "WITH " + features.replace("'g90'", f"'{release}'") + _CATALOG_BODY + """,
latest AS (SELECT sample_dir, max(file_modified) AS file_modified FROM sj_records GROUP BY sample_dir),
junction_peaks AS (
  SELECT seqname, start, "end", max(unique_reads) AS unique_reads, NULL AS tissue
  FROM sj_records JOIN latest USING (sample_dir, file_modified) GROUP BY seqname, start, "end"
)""" + _SCORES + """
SELECT *, regexp_replace(transcript_id, '\\.[0-9]+$', '') AS unversioned FROM weakest"""


RELEASE_SCORE_CHANGES_SQL = f"""
SELECT l.gene_id AS left_gene_id, l.transcript_id AS left_transcript_id, l.start AS left_start, l."end" AS left_end,
  l.unique_reads AS left_unique_reads, l.RNA2sj AS left_RNA2sj, l.RNA2sj_cds AS left_RNA2sj_cds,
  r.gene_id AS right_gene_id, r.transcript_id AS right_transcript_id, r.start AS right_start, r."end" AS right_end,
  r.unique_reads AS right_unique_reads, r.RNA2sj AS right_RNA2sj, r.RNA2sj_cds AS right_RNA2sj_cds
FROM ({_release_scores("g90")}) l JOIN ({_release_scores("g91")}) r USING (unversioned)
WHERE l.RNA2sj IS DISTINCT FROM r.RNA2sj OR l.RNA2sj_cds IS DISTINCT FROM r.RNA2sj_cds"""
