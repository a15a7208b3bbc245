"""Tests for the command-line interface. Product and customer data is synthetic."""

import inspect
from pathlib import Path

import pytest

from lakeload.cli import COMMANDS, OPTIONS, discover_queries, main
from tests.support import (
    build_products_json_line,
    list_visible_files,
    product,
    write_file,
)


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command and returns its stdout."""

    def run_command(*arguments):
        main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return run_command


def test_every_required_parameter_has_an_option():
    for job in [*COMMANDS.values(), *discover_queries().values()]:
        parameters = inspect.signature(job).parameters.values()
        required = {
            parameter.name
            for parameter in parameters
            if parameter.default is parameter.empty
        }
        assert required - OPTIONS.keys() == {"spark"}


def test_readme_lists_every_command_and_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in [*COMMANDS, *discover_queries()] if f"`{name}`" not in readme
    ] == []


def test_missing_required_options_exit_with_error(capsys):
    with pytest.raises(SystemExit):
        main(["cleanse", "--input", "somewhere"])
    assert "--metadata, --output" in capsys.readouterr().err


def test_cleanse_and_table_maintenance_commands(run, tmp_path):
    metadata = write_file(
        tmp_path / "categories.json", '{"Phones": {"filters": {"Brand": 1}}}'
    )
    output = tmp_path / "catalog"
    table = tmp_path / "catalog" / "categories"
    for brand in ("Acme", "Bolt"):
        input_path = write_file(
            tmp_path / f"{brand}.json",
            build_products_json_line(product("p1", Brand=brand)),
        )
        run(
            "cleanse",
            "--input",
            input_path,
            "--metadata",
            metadata,
            "--output",
            output,
            "--no-fill-popular",
        )

    stdout = run("show-category", "--output", output, "--category", "Phones")
    assert "Bolt" in stdout and "false" not in stdout and "Genre" not in stdout
    run("restore", "--table", table, "--version", 0)
    assert "Acme" in run("show", "--table", table)
    assert len(run("versions", "--table", table).splitlines()) == 3
    (expired_path,) = run("expire", "--table", table, "--keep", 1).splitlines()
    assert expired_path not in run("locations", "--table", table)


def test_customer_commands_accept_custom_separator(run, tmp_path):
    inbox, table, archive = (tmp_path / name for name in ("inbox", "table", "archive"))
    write_file(inbox / "a.csv", "customer_id;customer_name\n007;Lee, Ann\n8;\n")
    assert "false" in run(
        "check-customer-keys", "--input", inbox, "--separator", ";", "--infer-types"
    )
    run(
        "load-customers",
        "--input",
        inbox,
        "--table",
        table,
        "--archive",
        archive,
        "--separator",
        ";",
    )
    assert "007|     Lee, Ann" in run("show", "--table", table)
    assert list_visible_files(archive) == ["a.csv"]


def test_query_accepts_parameters_and_saves_result(spark, run, odd_landing, tmp_path):
    run(
        "query",
        "catalog_preview",
        "--landing",
        odd_landing,
        "--rows",
        2,
        "--save",
        tmp_path / "preview",
    )
    assert {
        row.row_no for row in spark.read.parquet(str(tmp_path / "preview")).collect()
    } == {1, 2}
