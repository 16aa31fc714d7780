"""formcast: forecasting jobs over keyed, dated panels of game results, on Spark.

The package turns stored player stat lines and landed box-score documents into
trailing-window features, team tables, fixtures, model forecasts, calibrated
intervals and reports. Every job is a DataFrame-in, DataFrame-out plan that
covers every league, team and player in one run.

Layout:
    sources/    reading tables and nested JSON documents; writing exports
    functions/  column expressions (parsing, rounding, labels, name keys)
    operators/  reusable panel operators (dedupe, windows, pairing, ranking,
                metrics, calibration)
    plans/      the jobs: each composes operators over the stored tables
    models/     boosted trees for means, quantiles and wins, stopped by patience
    streaming/  restartable file-stream ingest
"""

__version__ = "0.1.0"
