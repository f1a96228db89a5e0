import json

import pytest
from pyspark.sql import functions as F

from cellarsweep import cli
from cellarsweep.sources.store import TableStore
from cellarsweep.workspace import get_checkpoint_folder
from tests.support import collect_by_key, ids


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command: str) -> list[str]:
        cli.main(command.split())
        return capsys.readouterr().out.splitlines()

    return run_command


@pytest.fixture
def places(catalog, folder, store):
    extra_columns = {
        "ws_paring": F.lit("Pasta"),
        "tags": F.lit("on sale"),
        "is_dup": F.lit("unchecked"),
    }
    catalog.withColumns(extra_columns).write.parquet((folder / "wine").uri)
    return f"--catalog {(folder / 'wine').uri} --store {store.root.uri}"


def test_dry_run_prints_changes_without_writing(run, places, store):
    lines = run(
        f"keys --mode test --all --limit 2 --start-id 10 --null-as None {places}"
    )
    assert [json.loads(line)["after"] for line in lines] == ["None Brut", "Elm Estate"]
    assert store.current() is None


def test_runs_are_cumulative_and_preserve_other_columns(run, places, store):
    commands = [
        "keys --min-count 3",
        "backfill-keys --max-length 10",
        "backfill-tags --end-id 4",
    ]
    summaries = [
        json.loads(run(f"{command} --mode run {places}")[0]) for command in commands
    ]
    assert [(summary["updated"], summary["failed"]) for summary in summaries] == [
        (3, 0),
        (5, 4),
        (4, 0),
    ]
    row = store.read("catalog").filter("id = 4").first()
    assert (row.text_search, row.pairing) == ("Cedar Rouge", '["Tomato-based Dishes"]')
    assert (row.tags, row.is_dup) == ("on sale", "unchecked")


def test_mode_is_required(run):
    with pytest.raises(SystemExit):
        run("keys --catalog here --store there")


def test_queries_can_be_listed_and_run(spark, run, sample_tables, folder):
    assert any(line.startswith("profile_blanks: For each") for line in run("list"))
    run(
        f"query profile_blanks --tables {sample_tables} --output {(folder / 'out').uri}"
    )
    assert spark.read.parquet((folder / "out").uri).count() == 8


def test_query_keeps_store_and_cleans_up_intermediate_tables(spark, run, sample_tables):
    existing_names = set(get_checkpoint_folder(spark).names())
    run(f"query incremental_key_rebuild --tables {sample_tables}")
    (remaining_name,) = set(get_checkpoint_folder(spark).names()) - existing_names
    assert remaining_name.startswith("change-set")


def test_diff_overwrites_previous_output(run, places, folder):
    output_store = TableStore(folder / "difference")
    run(f"backfill-keys --mode run {places}")
    run(f"backfill-tags --mode run --end-id 4 {places}")
    assert run(f"diff {places} --output {output_store.root.uri}") == ['{"changed": 10}']
    assert run(f"diff {places} --old 0 --new 1 --output {output_store.root.uri}") == [
        '{"changed": 3}'
    ]
    changed_columns = collect_by_key(
        output_store.read("difference"), "id", "changed_columns"
    )
    assert changed_columns == dict.fromkeys([1, 2, 4], ["pairing"])
