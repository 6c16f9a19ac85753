"""Command line: run the warehouse build, model training, batch scoring or question answering.

    python -m agora build  --landing /data/landing --warehouse /data/warehouse
    python -m agora train  --sources /data/marketplace --bundle /models/delay
    python -m agora score  --sources /data/marketplace --bundle /models/delay --out /data/scores
    python -m agora answer --sources /data/marketplace --out /data/answers

Submit with ``spark-submit -m agora ...`` or run locally; the session reads its
settings (master, ``spark.checkpoint.dir``) from the environment as usual.
"""

from __future__ import annotations

import argparse

from agora.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="agora")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="land raw CSV exports and build every layer")
    build.add_argument("--landing", required=True)
    build.add_argument("--warehouse", required=True)
    train = sub.add_parser("train", help="train, evaluate and save the delay model")
    train.add_argument("--sources", required=True)
    train.add_argument("--bundle", required=True)
    score = sub.add_parser("score", help="score every order with a saved delay model")
    score.add_argument("--sources", required=True)
    score.add_argument("--bundle", required=True)
    score.add_argument("--out", required=True)
    answer = sub.add_parser("answer", help="route and answer the question log")
    answer.add_argument("--sources", required=True)
    answer.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session(f"agora-{args.command}")
    if args.command == "build":
        from agora.plans.build import warehouse_build

        warehouse_build(spark, args.landing, args.warehouse).show(truncate=False)
    elif args.command == "train":
        from agora.plans.model import delay_model_training

        delay_model_training(spark, args.sources, bundle_path=args.bundle).show(truncate=False)
    elif args.command == "score":
        from agora.plans.model import delay_batch_scoring

        delay_batch_scoring(spark, args.sources, bundle_path=args.bundle, scores_path=args.out).show(5)
    else:
        from agora.plans.questions import question_answering

        from agora.plans.publish import fresh_version

        question_answering(spark, args.sources).write.parquet(fresh_version(args.out))


if __name__ == "__main__":
    main()
