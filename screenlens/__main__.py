"""Command line for the jobs, for ``spark-submit screenlens/__main__.py <job> ...`` or ``python -m screenlens``.

Every job takes its locations as arguments; the Spark session comes from the
submit configuration (set ``spark.checkpoint.dir`` to a shared folder).
"""

from __future__ import annotations

import argparse
import os
import sys


def _session():
    from pyspark.sql import SparkSession

    return SparkSession.builder.appName("screenlens").getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="screenlens")
    sub = parser.add_subparsers(dest="job", required=True)

    c = sub.add_parser("classify", help="classify a tree into a result folder, in resumable waves")
    c.add_argument("--glob", default="s3a://*/*-jpg/*/*.jpeg")
    c.add_argument("--results", required=True)
    c.add_argument("--classifier", default="path", help="'path', a ranking model file (.json) or a saved model folder")
    c.add_argument("--loader", help="module:function that loads the model file named by --classifier")
    c.add_argument("--quarantine")
    c.add_argument("--run-id")
    c.add_argument("--seed", type=int, default=0)

    a = sub.add_parser("augment", help="write eight JPEG variants per image under a separate root")
    a.add_argument("--glob", default="s3a://*/*/*/*.jpeg")
    a.add_argument("--output", required=True)
    a.add_argument("--splits", default="train,test")
    a.add_argument("--quarantine")

    t = sub.add_parser("train", help="train, evaluate and save the crystal classifier")
    t.add_argument("--glob", default="s3a://*/*/*/*.jpeg")
    t.add_argument("--results", required=True)
    t.add_argument("--model", required=True)
    t.add_argument("--max-iter", type=int, default=20)
    t.add_argument("--reg-param", type=float, default=0.05)
    t.add_argument("--elastic-net", type=float, default=0.3)

    r = sub.add_parser("report", help="run a table-level report and print or save it")
    r.add_argument("name")
    r.add_argument("--tables", required=True)
    r.add_argument("--output", help="write the report as Parquet here instead of printing it")

    s = sub.add_parser("counts", help="keep dashboard counts of a result folder current (streaming)")
    s.add_argument("--results", required=True)
    s.add_argument("--counts", required=True)
    s.add_argument("--checkpoint", required=True)

    args = parser.parse_args(argv)
    spark = _session()

    if args.job == "classify":
        from screenlens.plans.classification import RankingClassifier, classification_job, run_results

        classifier = args.classifier
        if args.loader:
            classifier = RankingClassifier(classifier, loader=args.loader)
        elif classifier.endswith(".json"):
            classifier = RankingClassifier(classifier)
        elif classifier != "path":
            from pyspark.ml import PipelineModel

            classifier = PipelineModel.load(classifier)
        run = classification_job(spark, args.results, args.glob, classifier, seed=args.seed, run_id=args.run_id,
                                 quarantine_folder=args.quarantine)
        print(f"run {run}: {run_results(spark, args.results, run).count()} verdicts")
    elif args.job == "augment":
        from screenlens.plans.jobs import augmentation_job

        augmentation_job(spark, args.output, args.glob, tuple(args.splits.split(",")), args.quarantine)
    elif args.job == "train":
        from screenlens.plans.model_jobs import training_job

        training_job(spark, args.results, args.model, args.glob, args.max_iter, args.reg_param,
                     args.elastic_net).show()
    elif args.job == "report":
        from screenlens.plans import image_reports, reports

        fn = getattr(reports, args.name, None) or getattr(image_reports, args.name, None)
        if fn is None or not callable(fn):
            parser.error(f"unknown report {args.name!r}")
        df = fn(spark, args.tables)
        if args.output:
            df.write.mode("overwrite").parquet(args.output)
        else:
            df.show(50, truncate=False)
    elif args.job == "counts":
        from screenlens.streaming.jobs import stream_verdict_counts

        stream_verdict_counts(spark, args.results, args.counts, args.checkpoint).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    sys.exit(main())
