"""junctura: RNA-seq splice-junction support scoring on Spark.

The package turns a GFF3 gene annotation and the junction files of many
aligned RNA-seq runs into:

* an intron catalog of protein-coding transcripts, each exon and intron
  labelled by its coding coverage (``operators.catalog``);
* junction peak tables: the best unique-read support of every junction,
  overall and per tissue (``operators.peaks``);
* junction scores relative to the gene's mean support, and a score per
  transcript taken from its weakest coding junction (``operators.scoring``).

Every step is a ``DataFrame -> DataFrame`` function built from Spark's
built-in operators, so Catalyst plans and distributes the whole chain.
``plans.jobs`` wires the steps into jobs that read the input tables from a
folder, and ``streaming`` keeps peak tables current as run files land.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
