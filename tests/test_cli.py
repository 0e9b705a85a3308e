from arledger.__main__ import main, table_jobs


def test_list_names_the_table_jobs(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "rating_master" in names and "month_end_balances" in names
    assert set(names) == set(table_jobs())


def test_run_writes_the_result(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    assert main(["run", "customer_payment_counts", "--tables", sf001, "--out", out]) == 0
    df = spark.read.parquet(out)
    assert df.columns == ["customerid", "total_delayed_pays", "total_invoice_pays", "rating"]
    assert df.count() > 0


def test_overwrite_refuses_a_folder_that_is_not_a_table(spark, tmp_path):
    import pytest
    from arledger.sources.tables import NotATableError, replace
    folder = tmp_path / "mixed"
    folder.mkdir()
    (folder / "notes.txt").write_text("kept")
    with pytest.raises(NotATableError):
        replace(spark.range(3), str(folder))
    assert (folder / "notes.txt").read_text() == "kept"
    table = str(tmp_path / "table")
    replace(spark.range(3), table)
    replace(spark.range(5), table)
    assert spark.read.parquet(table).count() == 5


def test_ingest_and_load_commands(spark, tmp_path, capsys):
    # made-up stage with one AR file and one payment file
    stage = tmp_path / "stage"
    stage.mkdir()
    (stage / "ar_details_1.json").write_text('{"a": 1}\n{"a": 2}')
    (stage / "PAYMENT_DETAILS_1.json").write_text('{"customerid": 1}')
    wh = str(tmp_path / "wh")
    assert main(["ingest", "AR_DATA", "--stage", str(stage), "--warehouse", wh]) == 0
    assert "AR_DATA: 2 rows loaded" in capsys.readouterr().out
    assert main(["load", "--stage", str(stage), "--warehouse", wh]) == 0
    out = capsys.readouterr().out
    assert "AR_DATA: 0 rows loaded" in out and "PAYMENT_DATA: 1 rows loaded" in out
