import zipfile

from gleanery.sources import files
from gleanery.sources.files import read_zipped_csv, scan_archives, scan_files
from gleanery.sources.tables import read_table
from tests.support import assert_rows, get_physical_plan


def test_scan_files_is_recursive_and_matches_exact_extension(spark, tmp_path):
    (tmp_path / "a" / "b").mkdir(parents=True)
    for name in ("top.mp3", "a/b/vol. 1 50%+é.mp3", "a/other.MP3", "a/notes.txt"):
        (tmp_path / name).write_bytes(b"abc")
    assert_rows(
        scan_files(spark, str(tmp_path), "mp3").select("stem", "bytes"),
        [("top", 3), ("vol. 1 50%+é", 3)],
    )


def test_scan_archives_returns_one_row_per_matching_member(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "sounds.zip", "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in {
            "a.mp3": b"abc",
            "deep/b.mp3": b"",
            "c.txt": b"x",
        }.items():
            archive.writestr(name, content)
    members_df = scan_archives(spark, str(tmp_path), "mp3").drop("path", "archive_path")
    assert_rows(members_df, [("a", 3, b"abc", "a.mp3"), ("b", 0, b"", "deep/b.mp3")])


def test_scan_archives_splits_archive_across_partitions_and_tolerates_corrupt_member(
    spark, tmp_path, monkeypatch
):
    path = tmp_path / "vol. 1 50%+é.zip"
    with zipfile.ZipFile(path, "w") as archive:
        for index in range(40):
            archive.writestr(f"{index}.mp3", f"sound {index};")
    # One member is corrupted on purpose.
    path.write_bytes(path.read_bytes().replace(b"sound 7;", b"noise 7;"))
    monkeypatch.setattr(files, "PORTION_BYTES", 30)
    members_df = scan_archives(spark, str(tmp_path), "mp3")
    rows = members_df.selectExpr(
        "int(stem)", "content", "spark_partition_id()"
    ).collect()
    assert {row[0]: row[1] for row in rows} == {
        n: f"sound {n};".encode() for n in range(40)
    } | {7: None}
    assert len(rows) == 40 and len({row[2] for row in rows}) > 3


def test_read_zipped_csv_aligns_columns_by_name(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "shard_1.zip", "w") as archive:
        archive.writestr("a.csv", ',id,name\n0,1,"x,""y""\n\\z"\n1,2,NA\n2,3,\n')
        archive.writestr("nested/b.csv", "name,id\nnull,4\n")
        archive.writestr("c.csv", "id\n5\n")
        archive.writestr("header_only.csv", "id,name\n")
        archive.writestr("empty.csv", "")
        archive.writestr("readme.txt", "not a table")
    names = ['x,"y"\n\\z', "NA", None, "null", None]
    expected = [(row_id, name, "shard_1") for row_id, name in enumerate(names, 1)]
    assert_rows(
        read_zipped_csv(spark, str(tmp_path), "id int, name string").drop(
            "archive_path"
        ),
        expected,
    )


def test_repartitioning_small_table_preserves_pushdown(spark, small_dir):
    plan = get_physical_plan(
        read_table(spark, small_dir, "web_pages", spread=True)
        .filter("kind = 'x'")
        .select("url")
    )
    assert (
        "EqualTo(kind,x)" in plan
        and "ReadSchema: struct<page_id:bigint,kind:string,url:string>" in plan
    )
