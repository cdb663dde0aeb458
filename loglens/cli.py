"""Command-line entry points, meant for ``spark-submit`` or ``python -m loglens.cli``.

    word-count INPUT_DIR OUTPUT_DIR      count tokens of all text files; fails if OUTPUT_DIR exists
    page-views LOG_DIR                   count the lines of a folder of access-log files
    report NAME TABLES_DIR               show any job of loglens.plans by name, e.g. top_urls
"""

from __future__ import annotations

import argparse
import sys

from loglens.plans import clicks, clusters, exports, graph, hotspots, journeys, people, templates, traffic, warehouse, weblog, words
from loglens.session import build_session

_MODULES = (weblog, clicks, journeys, traffic, templates, warehouse, hotspots, words, people, exports, graph, clusters)


def _job(name: str):
    for module in _MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="loglens")
    sub = parser.add_subparsers(dest="command", required=True)
    wc = sub.add_parser("word-count")
    wc.add_argument("input_dir")
    wc.add_argument("output_dir")
    pv = sub.add_parser("page-views")
    pv.add_argument("log_dir")
    rp = sub.add_parser("report")
    rp.add_argument("name")
    rp.add_argument("tables_dir")
    rp.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "word-count":
        words.word_count_files(spark, args.input_dir, args.output_dir)
    elif args.command == "page-views":
        weblog.page_views_from_text(spark, args.log_dir).show()
    else:
        _job(args.name)(spark, args.tables_dir).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
