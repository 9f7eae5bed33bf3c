"""panelspark: point-in-time feature engineering and value estimation over panel data on Spark.

Entities (players) are observed period by period (seasons) in yearly export files. The library
cleans those exports, rates groups (teams) from their members, scores the opposition each group
faced, selects a cohort of labelled events (contracts), turns the history before each event into a
wide table of lag features, and fits, validates and applies a boosted-tree regressor, all as Spark
DataFrame and MLlib jobs.

Layout:
    sources/    table schemas, readers, CSV export and versioned publishing of outputs
    functions/  column expressions: team-code recoding, label checks, weighted means
    operators/  DataFrame -> DataFrame building blocks (cleaning, ratings, cohort, history, lags)
    ml/         preparation, penalised boosting, cross-validation and diagnostics
    streaming/  Structured Streaming maintenance of clean tables, ratings, cohort and scores
    plans/      one job per published table, taking (spark, tables_dir)
"""

__version__ = "0.1.0"
