"""Command-line interface: ``python -m musterline run | undo | job | list``."""

from __future__ import annotations

import inspect
import logging
import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timezone
from functools import partial
from importlib import import_module

from musterline.jobs import discover_jobs
from musterline.plans.guarded import GuardedRun
from musterline.plans.job import (
    JourneyDeliveryError,
    MissingSettingsError,
    ServiceConfig,
    require_settings,
    run_job,
)
from musterline.plans.nested import NestedRun
from musterline.plans.remote import DIALECTS
from musterline.plans.run import SegmentRun
from musterline.plans.undo import UndoError, undo
from musterline.session import build_session
from musterline.sources.jdbc import JdbcWarehouse
from musterline.sources.senders import (
    CACHE_POLICY,
    JOURNEY_POLICY,
    CloudFunctionSender,
    HttpsSender,
)
from musterline.sources.warehouse import ParquetWarehouse, Warehouse

TOKEN_ENV_VAR = "MUSTERLINE_TOKEN"
PASSWORD_ENV_VAR = "MUSTERLINE_JDBC_PASSWORD"

RUN_TYPES = {"plain": SegmentRun, "nested": NestedRun, "guarded": GuardedRun}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("musterline").setLevel(logging.INFO)
    try:
        options.command(options)
    except (MissingSettingsError, JourneyDeliveryError, UndoError) as error:
        raise SystemExit(str(error)) from error


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="musterline", description="Audience segmentation on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="refresh segments and send the changes to the services"
    )
    undo_parser = subparsers.add_parser(
        "undo", help="take back an undoable run and correct the cache"
    )
    for subparser in (run_parser, undo_parser):
        add = subparser.add_argument
        add("warehouse", help="folder of exported tables, or a jdbc: address")
        add("--work-dir", help="folder that keeps membership, statuses and runs")
        add("--run-id", help="name of the run; give a stopped run's to finish it")
        add(
            "--jdbc-property",
            type=_parse_key_value,
            action="append",
            default=[],
            metavar="NAME=VALUE",
        )
        add("--cache-host", help="host name of the cache service")
        add(
            "--header",
            type=_parse_key_value,
            action="append",
            default=[],
            metavar="NAME=VALUE",
        )
        add(
            "--parallelism",
            type=int,
            help="most requests in flight; one per core by default",
        )
    journey_group = run_parser.add_mutually_exclusive_group()
    journey_group.add_argument("--journey-url", help="address of the journey service")
    journey_group.add_argument(
        "--journey-function", help="AWS Lambda function for journeys; needs boto3"
    )
    run_parser.add_argument("--region", help="region of that function")
    run_parser.add_argument(
        "--tenant", type=int, action="append", help="run it, active or not; repeatable"
    )
    run_parser.add_argument(
        "--kind", choices=RUN_TYPES, default="plain", help="the kind of run"
    )
    run_parser.add_argument(
        "--dialect",
        choices=DIALECTS,
        default="warehouse",
        help="of stored SQL, over JDBC",
    )
    run_parser.add_argument(
        "--undoable", action="store_true", help="keep what the run replaces"
    )
    run_parser.set_defaults(command=_run_command)
    undo_parser.set_defaults(command=_undo_command)

    job_parser = subparsers.add_parser(
        "job", help="run one job by name; nothing is sent to any service"
    )
    job_parser.add_argument("name", choices=sorted(discover_jobs()), metavar="name")
    job_parser.add_argument("data_dir", help="folder of exported tables")
    job_parser.add_argument(
        "--work-dir", help="folder with earlier changes, and for what the job writes"
    )
    job_parser.add_argument(
        "--output", help="new folder for the result, instead of showing its first rows"
    )
    job_parser.add_argument(
        "--tenant", type=int, help="for a job on one tenant or segment"
    )
    job_parser.add_argument(
        "--segment", type=int, help="for a job on one segment of that tenant"
    )
    job_parser.set_defaults(command=_job_command)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected NAME=VALUE")
    return key, value


def _run_command(options: Namespace) -> None:
    services = _build_services(
        options, {"--journey-url": options.journey_url or options.journey_function}
    )
    if options.journey_function:
        client_factory = partial(
            import_module("boto3").client, "lambda", region_name=options.region
        )
        journey_sender = CloudFunctionSender(options.journey_function, client_factory)
    else:
        journey_sender = HttpsSender(
            os.environ[TOKEN_ENV_VAR], options.journey_url, dict(options.header)
        )
    services = replace(services, journey_sender=journey_sender)

    warehouse = _build_warehouse(options)
    tenants = options.tenant
    source = (
        DIALECTS[options.dialect](warehouse)
        if options.warehouse.startswith("jdbc:")
        else None
    )
    run = RUN_TYPES[options.kind](warehouse, options.run_id, undoable=options.undoable)
    while run:
        run_job(run, services, tenants, source).orderBy("nonprofit_id").show()
        run.table("delivery_totals").drop("nonprofit_id").groupBy("feed").sum().show()
        print(f"Every tenant's totals and delivery_totals are in {run.folder}")
        tenants = run.table("tenants")
        run = run.follow_up(tenants)


def _undo_command(options: Namespace) -> None:
    services = _build_services(options, {"--run-id": options.run_id})
    run = SegmentRun(_build_warehouse(options), options.run_id)
    run.save("undone", undo(run, services)).groupBy(
        "operation", "journey_started"
    ).count().show()
    print(f"The corrected members are in {run.folder}/undone")


def _build_services(
    options: Namespace, extra_required: dict[str, object]
) -> ServiceConfig:
    """Validate the required settings and build the service config, without a journey sender."""
    token = os.environ.get(TOKEN_ENV_VAR)
    required = {"--work-dir": options.work_dir, "--cache-host": options.cache_host}
    require_settings(**required, **extra_required, **{TOKEN_ENV_VAR: token})
    return ServiceConfig(
        options.cache_host,
        HttpsSender(token, None, dict(options.header)),
        cache_policy=replace(CACHE_POLICY, parallelism=options.parallelism),
        journey_policy=replace(JOURNEY_POLICY, parallelism=options.parallelism),
    )


def _build_warehouse(options: Namespace) -> Warehouse:
    if not options.warehouse.startswith("jdbc:"):
        return ParquetWarehouse(build_session(), options.warehouse, options.work_dir)
    properties = dict(options.jdbc_property)
    if password := os.environ.get(PASSWORD_ENV_VAR):
        properties["password"] = password
    return JdbcWarehouse(
        build_session(), options.warehouse, properties, options.work_dir
    )


def _job_command(options: Namespace) -> None:
    job = discover_jobs()[options.name]
    job_params = inspect.signature(job).parameters
    if options.segment is not None:
        require_settings(**{"--tenant": options.tenant is not None})
        job_kwargs = {"segment": (options.tenant, options.segment)}
    else:
        job_kwargs = {} if options.tenant is None else {"tenant": options.tenant}
    if unsupported := job_kwargs.keys() - job_params:
        raise SystemExit(f"{options.name} cannot be limited to one {unsupported.pop()}")
    if "run_at" in job_params:
        job_kwargs["run_at"] = datetime.now(timezone.utc)
    result_df = job(build_session(), options.data_dir, options.work_dir, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _list(options: Namespace) -> None:
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


if __name__ == "__main__":
    main()
