"""``python -m driftload.plans NAME DATA_DIR`` runs a named query; ``--help`` lists them."""

import argparse
import inspect
from collections.abc import Sequence

from driftload.plans.catalog import named_queries
from driftload.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="driftload.plans", description="Run a job or report on a dataset folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in named_queries().items():
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="folder with the dataset's Parquet tables"
        )
        subparser.add_argument(
            "--output",
            help="new folder that gets the result as Parquet; by default it is previewed",
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    result = args.query(build_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
