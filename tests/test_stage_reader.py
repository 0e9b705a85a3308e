import json
import os

import pytest
from pyspark.sql import functions as F

from arledger.feeds import AR, CUSTOMER, PAYMENT
from arledger.operators import staging as sops
from arledger.plans import ingest
from arledger.sources import stage as src

# Made-up staged files covering odd names, blank lines, empty and broken files.
FILES = {
    "ar_details_1.json": '{"a": 1}\n\n  {"a": 2}\t',
    "sub/ar_details_2.json": '{"a": 3}',
    "ar_details_dir/part 1.json": '{"a": 4}',
    "ar_details_a+b.json": '{"a": 5}',
    "ar_details_xjson": '{"a": 6}',
    "_ar_details_hidden.json": '{"a": 7}\n{"a": 8}',
    "ar_details_empty.json": "",
    "PAYMENT_DETAILS_1.json": '{"customerid": 1, "inv_age": 10, "term_days": 30}',
    "payment_details_2.json": '{"customerid": 2}',
    "customer_details_bad.json": '{"customer_id": 1}\n{"customer_id": ',
    "ar_details_3.json.bak": '{"a": 9}',
}


def _status(spark, root, **options):
    files = src.stage_files(spark, str(root))
    return src.file_status(files, src.parsed_lines(src.stage_lines(files, **options)))


def _write_stage(root):
    for rel, text in FILES.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
        os.utime(path, (1_700_000_000, 1_700_000_000))


def test_listing_sees_every_file(spark, tmp_path):
    _write_stage(str(tmp_path))
    files = src.stage_files(spark, str(tmp_path)).collect()
    assert {f.filename: f.size for f in files} == {name: len(text) for name, text in FILES.items()}


def test_file_counts_cover_hidden_empty_and_broken_files(spark, tmp_path):
    _write_stage(str(tmp_path))
    meta = {r.filename: (r.n_lines, r.n_blank, r.n_records, r.n_corrupt)
            for r in sops.stage_file_metadata(_status(spark, tmp_path)).collect()}
    assert set(meta) == set(FILES)
    assert meta["ar_details_1.json"] == (3, 1, 2, 0)
    assert meta["_ar_details_hidden.json"] == (2, 0, 2, 0)
    assert meta["ar_details_empty.json"] == (0, 0, 0, 0)
    assert meta["customer_details_bad.json"] == (2, 0, 1, 1)
    assert meta["ar_details_dir/part 1.json"] == (1, 0, 1, 0)


def test_feed_loads_follow_whole_path_patterns(spark, tmp_path):
    stage_root = str(tmp_path / "stage")
    _write_stage(stage_root)
    wh = ingest.Warehouse(spark, str(tmp_path / "wh"))
    assert ingest.load_feed(spark, stage_root, AR, wh) == 7
    loaded = {(r.filename, json.loads(r.j)["a"]) for r in
              wh.read_staging(AR).select("filename", F.to_json("raw").alias("j")).collect()}
    assert loaded == {("ar_details_1.json", 1), ("ar_details_1.json", 2),
                      ("sub/ar_details_2.json", 3), ("ar_details_dir/part 1.json", 4),
                      ("ar_details_a+b.json", 5), ("_ar_details_hidden.json", 7),
                      ("_ar_details_hidden.json", 8)}
    assert ingest.load_feed(spark, stage_root, PAYMENT, wh) == 1
    assert ingest.load_feed(spark, stage_root, CUSTOMER, wh) == 0
    bad = wh.read_quarantine(CUSTOMER).collect()
    assert [(r.filename, r.first_bad_line, r.bad_lines) for r in bad] == [
        ("customer_details_bad.json", 2, 1)]
    # a second run finds nothing new; a new file adds only its own rows
    assert ingest.load_feed(spark, stage_root, AR, wh) == 0
    with open(os.path.join(stage_root, "ar_details_new.json"), "w") as fh:
        fh.write('{"a": 10}\n{"a": 11}')
    assert ingest.load_feed(spark, stage_root, AR, wh) == 2
    assert wh.read_staging(AR).count() == 9


def test_manifest_pattern_is_looser_for_ar(spark, tmp_path):
    stage_root = str(tmp_path / "stage")
    _write_stage(stage_root)
    wh = ingest.Warehouse(spark, str(tmp_path / "wh"))
    assert ingest.register_manifest(spark, stage_root, AR.key, wh) == 8
    names = {r.filename for r in wh.manifests.read(AR.manifest_table).collect()}
    assert "ar_details_xjson" in names and "ar_details_3.json.bak" not in names
    assert ingest.register_manifest(spark, stage_root, AR.key, wh) == 8
    assert wh.manifests.read(AR.manifest_table).count() == 16


def test_manifest_registration_by_a_given_pattern(spark, tmp_path):
    stage_root = str(tmp_path / "stage")
    _write_stage(stage_root)
    wh = ingest.Warehouse(spark, str(tmp_path / "wh"))
    added = [ingest.register_manifest(spark, stage_root, f.key, wh, pattern=r"(sub/)?ar_details_[12]\.json")
             for f in (AR, CUSTOMER, PAYMENT)]
    assert added == [3, 3, 3]
    for f in (AR, CUSTOMER, PAYMENT):
        names = sorted(r.filename for r in wh.manifests.read(f.manifest_table).collect())
        assert names == ["ar_details_1.json", "ar_details_1.json", "sub/ar_details_2.json"]


def test_stopped_run_is_invisible_and_redone(spark, tmp_path):
    stage_root = str(tmp_path / "stage")
    _write_stage(stage_root)
    wh = ingest.Warehouse(spark, str(tmp_path / "wh"))
    assert ingest.load_feed(spark, stage_root, AR, wh) == 7
    # a second load that wrote its staging rows but stopped before its commit
    wh.read_records(AR).write.parquet(os.path.join(wh.staging(AR), "load=stopped"))
    assert wh.read_staging(AR).count() == 7
    with open(os.path.join(stage_root, "ar_details_late.json"), "w") as fh:
        fh.write('{"a": 12}')
    assert ingest.load_feed(spark, stage_root, AR, wh) == 1
    assert sorted((r.run, r.n_rows) for r in wh.loads(AR).collect()) == [(1, 7), (2, 1)]
    assert wh.read_staging(AR).count() == 8


def test_loads_need_no_success_markers(spark, tmp_path):
    stage_root = str(tmp_path / "stage")
    _write_stage(stage_root)
    wh = ingest.Warehouse(spark, str(tmp_path / "wh"))
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        assert ingest.load_feed(spark, stage_root, AR, wh) == 7
        assert ingest.load_feed(spark, stage_root, AR, wh) == 0
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert wh.read_staging(AR).count() == 7
    assert not list((tmp_path / "wh").rglob("_SUCCESS"))


def test_unknown_feed_type_is_an_error(spark, tmp_path):
    wh = ingest.Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(ValueError):
        ingest.register_manifest(spark, str(tmp_path), "INVOICE_DATA", wh)


def test_failed_feed_job_is_recorded_and_audited(spark, tmp_path):
    wh = ingest.Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(Exception):
        ingest.ingest_feed(spark, str(tmp_path / "no_such_stage"), AR, wh)
    runs = spark.read.parquet(wh.job_runs).collect()
    assert [(r.dag_id, r.state) for r in runs] == [(AR.job_name, "failed")]
    audit = spark.read.parquet(wh.audit_log).collect()
    assert [(r.jobName, r.status, r.message, r.desc) for r in audit] == [
        (AR.job_name, "failed", "DAG failed", "AR data json file load - 0rows")]


def _lines(text):
    return text.split("\n") if text else []


@pytest.mark.parametrize("split_bytes", [1, 2, 3, 7, 16, 1 << 20])
def test_lines_and_numbers_do_not_depend_on_the_splits(spark, tmp_path, split_bytes):
    # made-up texts: line ends at every place a split can begin, long lines, wide characters
    texts = {"a": "\n", "b": "\n\n\nx", "c": "ab\ncd\n", "d": "a" * 40 + "\nb", "e": "\u00e9\u6f22\n\u6f22\r\n",
             "f": "no end", "sub/_g": "1\n22\n333\n4444\n55555", "empty": ""}
    for name, text in texts.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    rows = src.stage_lines(src.stage_files(spark, str(tmp_path)), split_bytes).collect()
    want = [(name, i, line) for name, text in texts.items() for i, line in enumerate(_lines(text), 1)]
    assert sorted((r.filename, r.line_no, r.line) for r in rows) == sorted(want)


def test_long_lines_are_read_in_pieces(spark, tmp_path):
    long = "x" * (3 * src.READ_BYTES)
    (tmp_path / "long").write_text(f"{long}\nshort\n{long}")
    rows = src.stage_lines(src.stage_files(spark, str(tmp_path)), src.READ_BYTES).collect()
    assert sorted((r.line_no, len(r.line)) for r in rows) == [(1, len(long)), (2, 5), (3, len(long))]


def test_a_rejected_file_names_its_first_bad_line_whatever_its_size(spark, tmp_path):
    lines = ['{"a": 1}'] * 50
    lines[37] = '{"a": '
    (tmp_path / "customer_details_x.json").write_text("\n".join(lines))
    bad = sops.quarantine_broken_files(_status(spark, tmp_path, split_bytes=20)).collect()
    assert [(r.filename, r.first_bad_line, r.bad_lines, r.feed) for r in bad] == [
        ("customer_details_x.json", 38, 1, "CUSTOMER_DATA")]


def test_copies_are_found_by_content_across_splits(spark, tmp_path):
    for name, text in {"b": "same text", "a": "same text", "c": "same_text", "d": "", "e": "", "f": "same"}.items():
        (tmp_path / name).write_text(text)
    digests = src.file_digests(src.stage_files(spark, str(tmp_path)), split_bytes=4)
    assert sorted(tuple(r) for r in sops.duplicate_content_files(digests).collect()) == [
        ("a", "a", 2), ("b", "a", 2), ("d", "d", 2), ("e", "d", 2)]


def test_weekly_job_twice_registers_again_and_loads_nothing_new(spark, tmp_path):
    stage_root = str(tmp_path / "stage")
    _write_stage(stage_root)
    wh = ingest.Warehouse(spark, str(tmp_path / "wh"))
    assert ingest.ingest_feed(spark, stage_root, AR, wh) == 7
    assert ingest.ingest_feed(spark, stage_root, AR, wh) == 0
    assert wh.read_staging(AR).count() == 7
    assert wh.manifests.read(AR.manifest_table).count() == 16
    descs = sorted(r.desc for r in spark.read.parquet(wh.audit_log).collect())
    assert descs == ["AR data json file load - 0rows", "AR data json file load - 7rows"]


def test_array_per_file_layout(spark, tmp_path):
    # made-up files: two arrays of records, an empty file, one non-array and one bad array
    stage_root = tmp_path / "stage"
    stage_root.mkdir()
    (stage_root / "ar_details_1.json").write_text('[{"a": 1},\n {"a": 2}]')
    (stage_root / "ar_details_2.json").write_text('  [ {"a": 3} ]\n')
    (stage_root / "ar_details_3.json").write_text("")
    (stage_root / "ar_details_4.json").write_text('{"a": 4}')
    (stage_root / "ar_details_5.json").write_text('[{"a": 5}, 6]')
    wh = ingest.Warehouse(spark, str(tmp_path / "wh"))
    assert ingest.ingest_feed(spark, str(stage_root), AR, wh, layout="array") == 3
    got = sorted(json.loads(r.j)["a"] for r in
                 wh.read_staging(AR).select(F.to_json("raw").alias("j")).collect())
    assert got == [1, 2, 3]
    rejected = sorted(r.filename for r in wh.read_quarantine(AR).collect())
    assert rejected == ["ar_details_4.json", "ar_details_5.json"]
    assert wh.manifests.read(AR.manifest_table).count() == 3
