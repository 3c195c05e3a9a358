"""Run the jobs from the command line: python -m daybook COMMAND --help."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.csv_fields import COMMON_MARKERS
from daybook.functions.dates import DAY_FIRST, ISO
from daybook.networks import Network
from daybook.networks.checkpoints import Checkpoints
from daybook.operators.profiling import profile_columns
from daybook.plans.catalogue import discover_queries
from daybook.plans.delays import jobs as delays
from daybook.plans.delays.records import clean_delays, delay_table, merge_corrections
from daybook.plans.deliveries import untyped
from daybook.plans.incidents import jobs as incidents
from daybook.plans.models import jobs as models
from daybook.plans.models import recipes
from daybook.plans.models.generated import generate_samples
from daybook.plans.sales import backfill
from daybook.plans.sales import jobs as sales
from daybook.session import build_session
from daybook.sources import csv_lines, layouts
from daybook.sources.csv_files import read_csv, scan_untyped
from daybook.sources.datasets import BATCH_BYTES
from daybook.streaming import Schedule
from daybook.streaming.catalogue import DATASETS, start_stream
from daybook.streaming.files import ingest_delay_files, ingested_files
from daybook.tables import Table

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]
AddCommand = Callable[[str, Command, str], argparse.ArgumentParser]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then write its result to ``--output`` or print the first rows."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("daybook").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    try:
        result = args.command(spark, args)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        raise SystemExit(f"daybook: {error}") from error
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=60)


def _run_incidents(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean and load a batch of incidents, build an annual report and export that year's top systems."""
    return incidents.run_incident_job(
        spark, **_load_job_args(args), export_dir=args.export_dir
    ).stacked()


def _run_delays(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean and load a batch of delays, build an annual report and export that year's top corridors."""
    return delays.run_delay_job(
        spark, **_load_job_args(args), export_dir=args.export_dir
    ).stacked()


def _upsert_delay_corrections(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame:
    """Upsert delay messages into the delay table, taking the minutes from the latest message for each key."""
    changes = merge_corrections(
        delay_table(spark, args.table), clean_delays(spark.read.parquet(args.input))
    )
    return changes.groupBy("merge_outcome").count()


def _run_sales(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean and load a sales ledger using one of three rules, and build an annual report."""
    return sales.JOBS_BY_RULE[args.rule](spark, **_load_job_args(args)).stacked()


def _run_sales_and_training(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the strict sales job, then train the signal network, and summarise each stage."""
    samples = spark.read.parquet(args.samples)
    return sales.run_all_stages(
        spark, **_training_job_args(spark, args, recipes.SIGNAL_FLAG), samples=samples
    ).summary


def _run_delays_and_training(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame:
    """Run the delay job, then train the high-delay classifier, and summarise each stage."""
    samples = spark.read.parquet(args.samples)
    return delays.run_all_stages(
        spark, **_training_job_args(spark, args, recipes.HIGH_DELAY), samples=samples
    ).summary


def _run_incidents_and_training(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame:
    """Run the incident job, then train the control classifier on generated samples, and summarise each stage."""
    return incidents.run_all_stages(
        spark, **_training_job_args(spark, args, recipes.CONTROL), seed=args.seed
    ).summary


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load sales with valid dates, backfill those with parseable nonstandard dates, and quarantine the rest."""
    ledger = read_csv(spark, args.input, layouts.SALES, **_csv_options(args))
    table, quarantine = (
        backfill.ledger_table(spark, name) for name in (args.table, args.quarantine)
    )
    backfill.store_strictly_dated(ledger, table)
    backfill.backfill_dates(ledger, table, quarantine)
    return backfill.backfilled_rows(table, quarantine)


def _load_untyped(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load each input subfolder into a table with an inferred schema, and profile the stored columns."""
    load_result = untyped.load_folders(
        csv_lines.read_lines(spark, args.input), args.database
    )
    return untyped.profile_stored_columns(spark, load_result.tables)


def _profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the shape, column types, missing values and means of any CSV with a header."""
    return profile_columns(scan_untyped(spark, args.input, **_csv_options(args)))


def _validate_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate the header and lines of each file in the sales, incidents and delays input folders."""
    lines = csv_lines.read_lines(spark, args.input)
    return (
        csv_lines.infer_schemas(lines)
        if args.columns
        else csv_lines.validate_files(lines, layouts.BY_FOLDER)
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append delay files from a landing folder to a table, and quarantine malformed records."""
    schedule = Schedule(args.checkpoint_dir, args.every)
    tables = args.table, args.quarantine
    ingest_delay_files(
        spark, args.input, *tables, schedule, maxBytesPerTrigger=args.batch_bytes
    ).awaitTermination()
    return ingested_files(spark, args.table)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally update a table from the Parquet files in a landing folder."""
    schedule = Schedule(args.checkpoint_dir, args.every)
    settings = args.year, args.model_table, args.batch_bytes
    start_stream(
        spark, args.name, args.input, args.table, schedule, *settings
    ).awaitTermination()
    return Table(spark, args.table).read()


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL query against a stored table."""
    return Table(spark, args.table).query(args.input, **dict(args.param))


def _run_named_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query on a folder of Parquet datasets."""
    return discover_queries()[args.name](spark, args.input)


def _generate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Generate reproducible labelled samples for the train command."""
    sample_ids = spark.range(int(args.input)).toDF("sample_id")
    return generate_samples(
        sample_ids, "sample_id", recipes.BY_NAME[args.model], args.seed
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train a model on a Parquet table, save its parameters and return its loss curve."""
    training_df = spark.read.parquet(args.input)
    recipe = recipes.BY_NAME[args.model]
    if args.until_useful:
        return models.run_training_from_seed(
            training_df, recipe, args.seed, args.model_table
        ).loss_curve(spark)
    checkpoints = Checkpoints(args.checkpoint_dir) if args.checkpoint_dir else None
    initial_network = _init_network(spark, args, recipe)
    return models.run_training(
        training_df, recipe, initial_network, args.model_table, checkpoints
    ).loss_curve(spark)


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add a saved model's prediction to every row of a Parquet table."""
    return models.score(
        spark.read.parquet(args.input), recipes.BY_NAME[args.model], args.model_table
    )


def _load_job_args(args: argparse.Namespace) -> dict:
    """Build the keyword arguments shared by all load jobs."""
    target_args = {"table": args.table, "year": args.year}
    return {
        "input_path": args.input,
        **target_args,
        "date_format": args.date_format,
        **_csv_options(args),
    }


def _csv_options(args: argparse.Namespace) -> dict:
    return {"multiline": not args.single_line, "markers": args.missing}


def _training_job_args(
    spark: SparkSession, args: argparse.Namespace, recipe: recipes.Recipe
) -> dict:
    """Build the keyword arguments shared by all jobs with a training stage."""
    training_args = {
        "start": _init_network(spark, args, recipe),
        "model_table": args.model_table,
    }
    return {**_load_job_args(args), "export_dir": args.export_dir, **training_args}


def _init_network(
    spark: SparkSession, args: argparse.Namespace, recipe: recipes.Recipe
) -> Network:
    if args.start_weights:
        return Network.from_table(
            spark.read.parquet(args.start_weights),
            recipe.network,
            recipe.problem.architecture,
        )
    return Network.seeded(recipe.problem.architecture, args.seed)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="daybook", description="Jobs on dated operational records."
    )
    add_command = partial(
        _add_command, parser.add_subparsers(required=True, metavar="COMMAND")
    )
    _add_load_commands(add_command)
    _add_read_commands(add_command)
    _add_streaming_commands(add_command)
    _add_model_commands(add_command)
    return parser


def _add_command(
    commands, name: str, command: Command, takes: str
) -> argparse.ArgumentParser:
    subparser = commands.add_parser(
        name, help=command.__doc__, description=command.__doc__
    )
    subparser.set_defaults(command=command)
    subparser.add_argument("input", help=takes)
    common_group = subparser.add_argument_group("session and result")
    common_group.add_argument(
        "--master", help="Spark master; by default that of spark-submit, else local"
    )
    common_group.add_argument("--conf", help="a Spark setting", **_pairs())
    common_group.add_argument(
        "--output", help="new folder for the whole result as Parquet"
    )
    common_group.add_argument(
        "--show", type=int, default=100, help="rows to print without --output"
    )
    return subparser


def _add_load_commands(add_command: AddCommand) -> None:
    def add_job(
        name: str, command: Command, date_format: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, command, "CSV file, folder or glob")
        subparser.add_argument(
            "--table", required=True, help="table or database.table to load"
        )
        subparser.add_argument("--year", required=True, type=int, help="year to report")
        date_format_help = (
            "pattern, 'infer' or 'infer-with-time' (default: %(default)s)"
        )
        subparser.add_argument(
            "--date-format", default=date_format, help=date_format_help
        )
        _add_csv_options(subparser)
        return subparser

    report_parsers = add_job("incidents", _run_incidents, DAY_FIRST), add_job(
        "delays", _run_delays, ISO
    )
    add_job("sales", _run_sales, DAY_FIRST).add_argument(
        "--rule", required=True, choices=sales.JOBS_BY_RULE
    )
    incident_training_parser = add_job(
        "incidents-and-training", _run_incidents_and_training, DAY_FIRST
    )
    sample_training_parsers = (
        add_job("delays-and-training", _run_delays_and_training, ISO),
        add_job("sales-and-training", _run_sales_and_training, DAY_FIRST),
    )
    for subparser in sample_training_parsers:
        subparser.add_argument(
            "--samples", required=True, help="Parquet table to train on"
        )
    for subparser in incident_training_parser, *sample_training_parsers:
        _add_training_options(subparser)
    for subparser in (
        *report_parsers,
        incident_training_parser,
        *sample_training_parsers,
    ):
        subparser.add_argument(
            "--export-dir", required=True, help="folder for the CSV export"
        )

    backfill_parser = add_command("backfill", _backfill, "CSV file, folder or glob")
    backfill_parser.add_argument(
        "--table", required=True, help="table for the dated sales of this ledger"
    )
    backfill_parser.add_argument(
        "--quarantine", required=True, help="table for the sales that stay undated"
    )
    _add_csv_options(backfill_parser)

    untyped_parser = add_command("load-untyped", _load_untyped, "delivery folder")
    untyped_parser.add_argument(
        "--database", required=True, help="database for one table per subfolder"
    )
    add_command(
        "correct", _upsert_delay_corrections, "Parquet table of messages"
    ).add_argument("--table", required=True, help="the delay table")


def _add_csv_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--single-line",
        action="store_true",
        help="every line is a record, so stray quotes are text",
    )
    parser.add_argument(
        "--missing",
        nargs="*",
        default=COMMON_MARKERS,
        metavar="TEXT",
        help="cells that mean no value",
    )


def _add_read_commands(add_command: AddCommand) -> None:
    _add_csv_options(add_command("profile", _profile, "CSV file, folder or glob"))
    add_command("check", _validate_files, "delivery folder").add_argument(
        "--columns", action="store_true", help="infer types instead"
    )

    sql_parser = add_command("ask", _run_sql, "SQL text")
    sql_parser.add_argument(
        "--table", required=True, help="the stored table that the question reads"
    )
    sql_parser.add_argument(
        "--param", help="value of a :name in the question", **_pairs()
    )

    queries = discover_queries()
    query_parser = add_command("query", _run_named_query, "data folder")
    query_parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {function.__doc__}" for name, function in queries.items()
    )


def _add_streaming_commands(add_command: AddCommand) -> None:
    ingest_parser = add_command("ingest", _ingest, "landing folder")
    stream_parser = add_command("stream", _stream, "landing folder")
    for subparser in ingest_parser, stream_parser:
        subparser.add_argument("--table", required=True, help="table to keep current")
        subparser.add_argument(
            "--checkpoint-dir",
            required=True,
            help="shared folder for the stream's progress",
        )
        subparser.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
        subparser.add_argument(
            "--batch-bytes",
            type=int,
            default=BATCH_BYTES,
            help="most bytes of files in a batch",
        )
    ingest_parser.add_argument(
        "--quarantine", required=True, help="table for the rejected lines"
    )
    stream_parser.add_argument("name", choices=DATASETS, help="what the table holds")
    stream_parser.add_argument("--year", type=int, help="year of the top corridors")
    stream_parser.add_argument(
        "--model-table", help="table with the model for the risk scores"
    )


def _add_model_commands(add_command: AddCommand) -> None:
    generate_parser = add_command("generate", _generate, "number of samples")
    train_parser = add_command("train", _train, "Parquet table")
    score_parser = add_command("score", _score, "Parquet table")
    for subparser in generate_parser, train_parser, score_parser:
        subparser.add_argument("--model", required=True, choices=recipes.BY_NAME)
    generate_parser.add_argument("--seed", type=int, default=0)
    _add_training_options(train_parser)
    mode_group = train_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--until-useful",
        action="store_true",
        help="start afresh and train until the loss levels off",
    )
    mode_group.add_argument(
        "--checkpoint-dir",
        help="shared folder from which a stopped standard run resumes",
    )
    score_parser.add_argument(
        "--model-table", required=True, help="table with the trained parameters"
    )


def _add_training_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--model-table", required=True, help="table for the trained parameters"
    )
    parser.add_argument(
        "--start-weights",
        help="Parquet table of saved networks to start a standard run from",
    )
    parser.add_argument("--seed", type=int, default=0, help="seed of a fresh start")


def _pairs() -> dict:
    return {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
