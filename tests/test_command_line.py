"""Tests for the command-line interface."""

import sys
from unittest.mock import MagicMock, Mock

import pytest

from musterline import __main__ as cli
from musterline.jobs import discover_jobs
from tests.support.services import RequestRecorder
from tests.support.tables import definition, make_filter_sql, write_tables


@pytest.fixture(autouse=True)
def existing_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, description in lines] == sorted(discover_jobs())


def test_job_writes_result_to_output_path(spark, awkward_dir, tmp_path):
    cli.main(
        ["job", "active_tenants", awkward_dir, "--output", str(tmp_path / "result")]
    )
    assert sorted(spark.read.parquet(str(tmp_path / "result")).collect()) == [
        (1,),
        (7,),
    ]


def test_run_reports_all_missing_settings(monkeypatch):
    monkeypatch.delenv(cli.TOKEN_ENV_VAR, raising=False)
    with pytest.raises(
        SystemExit, match="--work-dir, --journey-url, MUSTERLINE_TOKEN$"
    ):
        cli.main(["run", "tables", "--cache-host", "cache.example"])


def test_run_sends_changes_once_for_specified_inactive_tenant(
    tmp_path, work_dir, monkeypatch
):
    input_dir = write_tables(
        tmp_path / "data",
        nonprofits=[
            {"nonprofit_id": tenant, "is_active": tenant == 1} for tenant in (1, 2)
        ],
        supporter_segments=[
            definition(7, make_filter_sql(tenant), tenant=tenant) for tenant in (1, 2)
        ],
    )
    recorder = RequestRecorder(tmp_path)
    monkeypatch.setattr(cli, "HttpsSender", lambda *args: recorder.sender())
    # Dummy token for testing.
    monkeypatch.setenv(cli.TOKEN_ENV_VAR, "made-up-token")
    service_args = [
        "--cache-host",
        "cache.example",
        "--journey-url",
        "https://journeys.example",
    ]
    for _ in range(2):
        cli.main(
            ["run", input_dir, "--work-dir", work_dir, "--tenant", "2", *service_args]
        )
    assert recorder.bodies() == [
        '{"nonprofitId":2,"segmentId":7,"supporterIds":[2]}',
        '{"segmentId":"7","supporterIds":["2"]}',
    ]


def test_run_forwards_senders_headers_and_parallelism(empty_dir, work_dir, monkeypatch):
    mock_run_job = Mock()
    mock_run_type = MagicMock()
    mock_boto3 = Mock()
    mock_run_type.return_value.follow_up.return_value = None
    monkeypatch.setattr(cli, "run_job", mock_run_job)
    monkeypatch.setitem(cli.RUN_TYPES, "nested", mock_run_type)
    monkeypatch.setitem(sys.modules, "boto3", mock_boto3)
    # Dummy token for testing.
    monkeypatch.setenv(cli.TOKEN_ENV_VAR, "made-up-token")
    service_args = "--cache-host cache.example --journey-function start --region north"
    run_args = "--header X-Env=a=b --parallelism 3 --kind nested --undoable"
    cli.main(
        [
            "run",
            empty_dir,
            "--work-dir",
            work_dir,
            *service_args.split(),
            *run_args.split(),
        ]
    )

    run, service_config, *_ = mock_run_job.call_args.args
    assert run is mock_run_type.return_value and mock_run_type.call_args.kwargs == {
        "undoable": True
    }
    assert service_config.cache_sender.headers == {"X-Env": "a=b"}
    assert (
        service_config.cache_policy.parallelism
        == service_config.journey_policy.parallelism
        == 3
    )
    assert service_config.journey_sender.function_name == "start"
    service_config.journey_sender.connect()
    mock_boto3.client.assert_called_once_with("lambda", region_name="north")


def test_undo_rejects_unknown_run_id(empty_dir, work_dir, monkeypatch):
    # Dummy token for testing.
    monkeypatch.setenv(cli.TOKEN_ENV_VAR, "made-up-token")
    with pytest.raises(SystemExit, match="not finished"):
        cli.main(
            [
                "undo",
                empty_dir,
                "--work-dir",
                work_dir,
                "--cache-host=c",
                "--run-id=never",
            ]
        )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["refresh_one_tenant"], "missing required settings: tenant"),
        (["refresh_one_segment"], "missing required settings: segment"),
        (["refresh_one_segment", "--segment=7"], "missing required settings: --tenant"),
        (["refresh_segments", "--tenant=1"], "cannot be limited to one tenant"),
    ],
)
def test_job_validates_tenant_and_segment_arguments(empty_dir, arguments, complaint):
    with pytest.raises(SystemExit, match=complaint):
        cli.main(["job", *arguments, empty_dir])


def test_job_refreshes_specified_segment(spark, tmp_path):
    definitions = [
        definition(7, make_filter_sql(tenant), tenant=tenant) for tenant in (1, 2)
    ]
    input_dir = write_tables(tmp_path, supporter_segments=definitions)
    output_dir = f"{tmp_path}/result"
    cli.main(
        [
            "job",
            "refresh_one_segment",
            input_dir,
            "--tenant=2",
            "--segment=7",
            "--output",
            output_dir,
        ]
    )
    assert spark.read.parquet(output_dir).collect() == [(2, 7, 2, "added", 1, True)]
