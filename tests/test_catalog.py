import pytest
from pyspark.errors import AnalysisException

from offercast.ml.registry import ChampionStore
from offercast.queries import catalog, training
from tests.comparing import assert_same_table, run_reference_sql, table_to_rows


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        catalog.main(["--help"])
    assert set(catalog.QUERIES) <= set(capsys.readouterr().out.split())


def test_output_does_not_overwrite_existing_directory(spark, awkward_dir, tmp_path):
    args = ["snapshot_months", awkward_dir, "--output", f"{tmp_path}/months"]
    catalog.main(args)
    with pytest.raises(AnalysisException, match="already exists"):
        catalog.main(args)
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/months"),
        run_reference_sql("snapshot_months", awkward_dir),
    )


def test_champion_is_saved_to_given_model_directory(spark, awkward_dir, tmp_path):
    champion_id = max(
        training.select_champion(spark, awkward_dir, str(tmp_path)).collect()
    ).champion_id
    family_by_id = dict(
        table_to_rows(
            run_reference_sql("all_models", awkward_dir).select(
                ["model_id", "model_family"]
            )
        )
    )
    assert (
        ChampionStore(spark, str(tmp_path)).load().family == family_by_id[champion_id]
    )


def test_rerunning_command_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        catalog.main(
            [
                "scoring_table",
                awkward_dir,
                "--table-folder",
                str(tmp_path),
                "--namespace",
                "monthly",
            ]
        )

    assert [
        table.name for table in spark.catalog.listTables("monthly") if table.namespace
    ] == ["offers_scoring_table"]
    (table_dir,) = (tmp_path / "monthly").iterdir()
    assert_same_table(
        spark.read.parquet(str(table_dir)),
        run_reference_sql("scoring_table", awkward_dir),
    )


def test_rejects_model_folder_for_query_without_models(capsys):
    with pytest.raises(SystemExit):
        catalog.main(["snapshot_months", "data", "--model-folder", "models"])
    assert "keeps no models" in capsys.readouterr().err
