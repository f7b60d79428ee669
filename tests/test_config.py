"""Configuration errors fail a job before it reads any IDs, or exclude only the invalid contract."""

import json
from unittest import mock

import pytest

from switchboard.config.api import ApiConfig
from switchboard.config.contracts import parse_contracts
from switchboard.config.technical import (
    evaluation_levels,
    parse_technical_columns,
    transitive_dependencies,
)
from switchboard.errors import ConfigError, ParameterError
from switchboard.plans import configuration, download_payloads
from switchboard.session import JOB_SETTINGS, STARTUP_SETTINGS, get_shared_folder
from switchboard.streaming.events import stream_event_pairs
from tests.samples import api_files, contract, field_mapping_spec, event_file


def api(overrides=None):
    files = api_files() | (overrides or {})
    return ApiConfig(
        lambda keys: {key: json.dumps(files[key]) for key in keys if key in files}
    )


def flows(**flow_specs):
    return {"api/flows.json": api_files()["api/flows.json"] | {"flows": flow_specs}}


def test_select_all_returns_enabled_flows_with_conversation_kind():
    assert [flow.tag for flow in api().select("all")] == [
        "conversations",
        "surveys",
        "transcripts",
    ]
    assert [flow.tag for flow in api().select(["surveys", "notes", "surveys"])] == [
        "surveys",
        "notes",
    ]
    with pytest.raises(ParameterError, match="no flow"):
        api(flows(notes={"enabled": True, "domain": "calls"})).select("all")


@pytest.mark.parametrize(
    ("tag", "status"),
    [
        ("Surveys", "undeclared"),
        ("paused", "disabled"),
        ("without_endpoints", "no_endpoints"),
        ("unstaged", "unknown_stage"),
        ("doubled", "duplicate_stage"),
    ],
)
def test_select_rejects_non_runnable_flow(tag, status):
    with pytest.raises(ParameterError, match=status):
        api().select(["surveys", tag])


@pytest.mark.parametrize(
    "changes",
    [
        flows(surveys={"domain": "calls"}),
        flows(surveys={"enabled": True, "domain": "nowhere"}),
        {"api/output.json": {"a": "only one"}},
        {"api/core.json": {"direct": "api/calls.json"}},
        {"api/core.json": {"direct": "api/calls.json", "status": "api/absent.json"}},
        {"api/core.json": {"direct": "api/calls.json", "status": "api/jobs.json"}},
        {"api/stages.json": []},
    ],
)
@pytest.mark.parametrize(
    "job", [configuration.flow_registry, download_payloads.surveys_daily_payloads]
)
def test_invalid_config_fails_job(spark, area, changes, job):
    area.configure(changes)
    with pytest.raises(ConfigError):
        job(spark, area.data)


@pytest.mark.parametrize(
    ("faulty", "reason"),
    [
        ([], "must be a dict"),
        (contract(source=None), "source"),
        (contract(columns=[]), "no columns"),
        (
            contract(columns=[{"position": 1, "name": "a`b", "type": "string"}]),
            "plain column name",
        ),
        (
            contract(
                columns=[
                    {"position": 1, "name": name, "type": "string"} for name in "aA"
                ]
            ),
            "twice",
        ),
        (
            contract(columns=[{"position": 1, "name": "Year", "type": "integer"}]),
            "reserved",
        ),
        (
            contract(output_core={"prefix_pattern": "../outside"}),
            "inside the output folder",
        ),
        (
            contract(technical={"x": {"calculus_type": "guess"}}),
            "unknown calculus_type",
        ),
        (
            contract(
                technical={
                    "x": field_mapping_spec("y"),
                    "y": field_mapping_spec("organization", "x"),
                }
            ),
            "circle",
        ),
    ],
)
def test_invalid_contract_is_excluded_with_reason(faulty, reason):
    contracts = parse_contracts(
        {
            "a": json.dumps(faulty),
            "b": json.dumps(contract()),
            "c": json.dumps(contract()),
        }
    )
    assert [valid_contract.key for valid_contract in contracts] == ["b", "c"]
    assert reason in contracts.broken["a"]


def test_technical_column_dependencies_have_no_depth_limit():
    columns = parse_technical_columns(
        {f"c{n}": field_mapping_spec(f"c{n + 1}") for n in range(1200)}, []
    )
    assert len(evaluation_levels(columns)) == 1200
    assert len(transitive_dependencies(columns, "c0")) == 1199


def test_shared_folder_is_required_on_cluster():
    spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    spark.sparkContext.master = "yarn"
    with pytest.raises(ConfigError):
        get_shared_folder(spark)
    spark.conf.get.return_value = "hdfs:///shared"
    assert get_shared_folder(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_unused_config_files_are_not_read():
    unserialisable = object()
    assert api({"api/notes.txt": unserialisable}).select("surveys")


def test_job_applies_only_job_settings_to_caller_session(spark, area):
    session = spark.newSession()
    for name in filter(session.conf.isModifiable, [*STARTUP_SETTINGS, *JOB_SETTINGS]):
        session.conf.unset(name)
    original_conf = session.conf.getAll
    area.land("event_files", event_file(1, "e", "c", "s"))
    area.run(session, stream_event_pairs)
    assert session.conf.getAll == original_conf | JOB_SETTINGS
