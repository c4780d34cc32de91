"""Command decorator, shared CLI options and the execution context built from those options."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gaugelake.operators.readings import AnyRules
from gaugelake.rules import STANDARD_RULES, Rules
from gaugelake.sources.lake import Lake
from gaugelake.sources.rule_table import collect_rules, read_rule_table, rules_as_table
from gaugelake.sources.topic import FolderTopic, KafkaTopic, Topic
from gaugelake.streaming.runner import AVAILABLE_NOW, DEFAULT_TRIGGER, StreamRun

OptionAdder = Callable[[ArgumentParser], object]


def option(*flags: str, **kwargs: object) -> OptionAdder:
    """Declare a CLI option using the same arguments as ``add_argument``."""
    return lambda parser: parser.add_argument(*flags, **kwargs)


def lake_options(parser: ArgumentParser) -> None:
    """Add the options used by ``Call.lake``."""
    parser.add_argument(
        "--lake", required=True, metavar="ROOT", help="the lake's root folder"
    )
    parser.add_argument(
        "--domain", default=Lake.domain, help="the curated zone's domain folder"
    )


def topic_options(parser: ArgumentParser) -> None:
    """Add the options used by ``Call.topic``."""
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--brokers", metavar="HOST:PORT,...", help="Kafka bootstrap servers"
    )
    source_group.add_argument(
        "--topic-folder", metavar="PATH", help="Parquet records instead of Kafka"
    )
    topic_name_option(parser)
    parser.add_argument(
        "--kafka-option",
        action="append",
        nargs=2,
        default=[],
        metavar=("KEY", "VALUE"),
        help="a connector option such as maxOffsetsPerTrigger; may be repeated",
    )


def run_options(parser: ArgumentParser) -> None:
    """Add the options used by ``Call.run``."""
    checkpoints_option(parser)
    parser.add_argument(
        "--trigger",
        default=DEFAULT_TRIGGER,
        help=f"time between batches (default: %(default)s), or {AVAILABLE_NOW} to stop when done",
    )


topic_name_option = option("--topic", default=Lake.topic, help="the topic's name")
checkpoints_option = option(
    "--checkpoints", required=True, metavar="ROOT", help="a shared folder"
)
rules_option = option(
    "--rules", metavar="PATH", help="a table that replaces the standard rules"
)
csv_option = option(
    "--csv", metavar="FOLDER", help="write all rows here instead of showing some"
)


@dataclass(frozen=True)
class Call:
    """The Spark session and parsed arguments for a command invocation."""

    spark: SparkSession
    args: Namespace

    @property
    def lake(self) -> Lake:
        """The data lake that the command operates on."""
        topic = getattr(self.args, "topic", Lake.topic)
        return Lake(self.spark, self.args.lake, topic, self.args.domain)

    @property
    def topic(self) -> Topic:
        """The topic to read from or publish to."""
        args = self.args
        if args.topic_folder:
            return FolderTopic(self.spark, args.topic_folder)
        return KafkaTopic(self.spark, args.brokers, args.topic, dict(args.kafka_option))

    @property
    def run(self) -> StreamRun:
        """The stream config. Per-command subdirectories let commands share a checkpoint root."""
        return StreamRun(self.args.checkpoints, self.args.trigger).part(
            self.args.command.name
        )

    @property
    def ingest_run(self) -> StreamRun:
        """The ingest command's stream config, for commands that resume from its checkpoints."""
        return StreamRun(self.args.checkpoints).part("ingest")

    @cached_property
    def rule_table(self) -> DataFrame:
        """The active rules as a DataFrame."""
        if self.args.rules:
            return read_rule_table(self.spark, self.args.rules)
        return rules_as_table(self.spark, STANDARD_RULES)

    @property
    def validation(self) -> AnyRules:
        """The active validation rules. A custom rule table is joined, so it can be any size."""
        return self.rule_table if self.args.rules else STANDARD_RULES

    @cached_property
    def rules(self) -> Rules:
        """The active rules as a list."""
        return collect_rules(self.rule_table) if self.args.rules else STANDARD_RULES


@dataclass(frozen=True)
class Command:
    """A subcommand. ``run`` returns a DataFrame to show, a value to print as JSON, or ``None``."""

    run: Callable[[Call], object]
    options: Sequence[OptionAdder]

    @property
    def name(self) -> str:
        """The subcommand name used on the command line."""
        return self.run.__name__.replace("_", "-")

    @property
    def summary(self) -> str | None:
        """The help text shown in the command list."""
        return self.run.__doc__

    def add_to(self, parser: ArgumentParser) -> None:
        """Register this command and its options on ``parser``."""
        parser.description = self.summary
        parser.set_defaults(command=self)
        for add_option in self.options:
            add_option(parser)


def command(*options: OptionAdder) -> Callable[[Callable[[Call], object]], Command]:
    """Return a decorator that turns a function into a subcommand named after it."""
    return lambda handler: Command(handler, options)
