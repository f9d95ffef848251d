"""Command line: ``python -m icebed <command> <input> <output>``.

Commands:
  ingest-csv      <observations.csv> <output folder>   typed observation table
  holdout-native  <tables folder>    <output folder>   array holdout job: predictions CSV and metrics.txt
  bed-model       <array files>      <output folder>   model from .npy arrays: predictions.csv and metrics.txt
  surface-slope   <array files>      <output folder>   slope of every grid cell as array surf_slope
  fit-model       <tables folder>    <model folder>    deep model of all clean observations, saved for later runs
  score-export    <model folder> <observations.csv> <output folder>   predictions of a saved model
  evaluate-parts  <predictions folder>                 RMSE, MAE and R² of part-*.csv files
"""

from __future__ import annotations

import sys

USAGE = __doc__


def _session():
    from pyspark.sql import SparkSession

    return SparkSession.builder.appName("icebed").getOrCreate()


def main(argv: list[str]) -> int:
    need = {"ingest-csv": 2, "holdout-native": 2, "bed-model": 2, "surface-slope": 2, "fit-model": 2, "score-export": 3, "evaluate-parts": 1}
    if not argv or argv[0] not in need or len(argv) - 1 < need[argv[0]]:
        sys.stderr.write(USAGE)
        return 2
    cmd, args = argv[0], argv[1:]
    spark = _session()
    if cmd == "ingest-csv":
        from icebed.plans.text_export import ingest

        print(f"{ingest(spark, args[0], args[1], fmt='csv').count()} rows written to {args[1]}")
    elif cmd == "holdout-native":
        from icebed.plans.workflows import array_holdout_native_to

        array_holdout_native_to(spark, args[0], args[1]).show(truncate=False)
    elif cmd == "bed-model":
        from icebed.plans.array_files import bed_model_from_files

        bed_model_from_files(spark, args[0], args[1]).show(truncate=False)
    elif cmd == "surface-slope":
        from icebed.plans.slopes import surface_slope_from_files

        print(f"{surface_slope_from_files(spark, args[0], args[1]).count()} cells written to {args[1]}")
    elif cmd == "fit-model":
        from icebed.plans.models import deep_full_model

        deep_full_model(spark, args[0]).save(args[1])
    elif cmd == "score-export":
        from icebed.plans.new_exports import score_export
        from icebed.sources.text import read_observation_csv

        print(f"{score_export(spark, args[0], read_observation_csv(spark, args[1]), args[2]).count()} rows written to {args[2]}")
    else:
        from icebed.plans.saved import evaluate_prediction_files

        for r in evaluate_prediction_files(spark, args[0]).orderBy("metric").collect():
            print(r["line"])
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
