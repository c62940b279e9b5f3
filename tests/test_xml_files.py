"""XML dump files: exact round trip through the line-wise scan, malformed-record modes, built-in reader."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry import schemas
from quarry.sources import xml_files as XF


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_posts_round_trip_exactly(spark, odd, tmp_path):
    posts = spark.read.parquet(f"{odd}/posts.parquet").select(*schemas.POSTS_NAMES).dropDuplicates()
    # The dump format holds timestamps to the millisecond.
    posts = posts.where(F.col("Id").isNotNull()).withColumns({
        c: F.date_trunc("millisecond", F.col(c)).cast("timestamp_ntz") for c in schemas.POSTS_TIMESTAMP})
    path = str(tmp_path / "posts")
    XF.write_row_lines(posts.repartition(3), path)
    back = XF.load_dump(spark, path, schemas.POSTS_SCHEMA)
    assert back.columns == schemas.POSTS_NAMES
    assert _rows(back) == _rows(posts)


def test_builtin_reader_reads_the_same_files(spark, tmp_path):
    tags = spark.createDataFrame([(1, "c++", 3, None, 7), (2, " sp ", 0, 5, None)], schemas.TAGS_SCHEMA)
    path = str(tmp_path / "tags")
    XF.write_row_lines(tags.coalesce(1), path, "tags")
    assert _rows(XF.read_xml(spark, path, "row", schemas.TAGS_SCHEMA)) == _rows(tags)


def test_malformed_modes(spark, tmp_path):
    path = tmp_path / "bad"
    path.mkdir()
    # Made-up dump with a raw '&' on its second row line.
    (path / "posts-2025-01-01-s000.xml").write_text(
        '<?xml version="1.0" encoding="utf-8"?>\n<posts>\n  <row Id="1" Score="1" />\n'
        '  <row Id="2" Body="a & b" />\n  <row Id="3" Score="2" />\n</posts>\n')
    with pytest.raises(XF.MalformedRecords):
        XF.read_row_lines(spark, str(path), "FAILFAST")
    permissive = XF.read_row_lines(spark, str(path), "PERMISSIVE").orderBy("line_no").collect()
    assert [r["Id"] for r in permissive] == [1, None, 3] and permissive[1]["corrupt_record"].strip().startswith("<row Id=\"2\"")
    assert [r["Id"] for r in XF.read_row_lines(spark, str(path), "DROPMALFORMED").orderBy("line_no").collect()] == [1, 3]


def _dump(folder, *lines: str) -> str:
    """A made-up dump file of tags."""
    (folder / "Tags.xml").write_text("\n".join(['<?xml version="1.0" encoding="utf-8"?>', "<tags>", *lines]))
    return str(folder / "Tags.xml")


def test_one_dump_file_is_read_in_many_parts(spark, tmp_path):
    path = _dump(tmp_path, *(f'  <row Id="{i}" TagName="name-{i}" Count="3" />' for i in range(20_000)), "</tags>")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        rows = XF.load_dump(spark, path, schemas.TAGS_SCHEMA)
        assert rows.rdd.getNumPartitions() > 5
        assert rows.agg(F.count_distinct("Id"), F.sum("Count")).first()[:] == (20_000, 60_000)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("line", ['<row Id="1" Count="abc" />', '<row Id="1" TagName="a & b" />', "stray text", '<row Id="1"'])
def test_a_malformed_dump_fails(spark, tmp_path, line):
    with pytest.raises(Exception, match="malformed line"):
        XF.load_dump(spark, _dump(tmp_path, line, "</tags>"), schemas.TAGS_SCHEMA).count()


def test_a_dump_cut_short_fails(spark, tmp_path):
    with pytest.raises(ValueError, match="1 root elements begin and 0 end"):
        XF.load_dump(spark, _dump(tmp_path, '<row Id="1" />'), schemas.TAGS_SCHEMA)


def test_the_builtin_reader_fails_on_a_value_of_the_wrong_type(spark, tmp_path):
    path = _dump(tmp_path, '<row Id="1" Count="abc" />', "</tags>")
    with pytest.raises(Exception, match="Count cannot be abc"):
        XF.read_xml(spark, path, "row", schemas.TAGS_SCHEMA).collect()
    assert XF.read_xml(spark, path, "row", schemas.TAGS_SCHEMA, "PERMISSIVE").first()["Count"] is None


#: A made-up dump: rows over several lines and side by side, comments that hold rows, and three malformed elements.
FREE = """<?xml version="1.0"?>
<tags><!-- <row Id="90" /> --><row Id="1"
  TagName="a > b /> c"
  Count="3"/><row Id="2" TagName='x --> y'></row> <row Id="3" Count="3x" />
<!-- several <row Id="91" /> and
 <row Id="92" /> --> <row Id="4" TagName="raw & sign"/><row Id="5">
</row ><rowset/><row Id="6" TagName="a < b" /><row Id="7" TagName="&lt;row&#xA;" /> <!-- end -->
</tags>
"""


def test_rows_in_any_layout(spark, tmp_path):
    (tmp_path / "Tags.xml").write_text(FREE)
    columns = [(f.name, f.dataType) for f in schemas.TAGS_SCHEMA.fields]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("1m", "40", "97"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            read = lambda mode: XF.read_row_elements(spark, str(tmp_path / "Tags.xml"), mode, columns)
            good = {r.Id: (r.TagName, r.Count) for r in read("DROPMALFORMED").collect()}
            assert good == {1: ("a > b /> c", 3), 2: ("x --> y", None), 5: (None, None), 7: ("<row\n", None)}, size
            every = read("PERMISSIVE").collect()
            assert sorted(r.corrupt_record for r in every if r.Id is None) == [
                '<row Id="3" Count="3x" />', '<row Id="4" TagName="raw & sign"/>', '<row Id="6" TagName="a < b" />']
            assert len(every) == 7
            with pytest.raises(XF.MalformedRecords):
                read("FAILFAST")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_the_parts_of_a_free_dump_are_read_where_they_stand(spark, tmp_path):
    """Made-up rows, of which a comment over several parts of the file withdraws some."""
    row = lambda i: f'<row Id="{i}" Count="3" />'
    (tmp_path / "Tags.xml").write_text(f"<tags>{''.join(map(row, range(400)))}<!-- {''.join(map(row, range(400, 700)))} -->{''.join(map(row, range(700, 1000)))}</tags>")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
        rows = XF.read_row_elements(spark, str(tmp_path / "Tags.xml"), "DROPMALFORMED", [(f.name, f.dataType) for f in schemas.TAGS_SCHEMA.fields])
        assert sorted(r.Id for r in rows.collect()) == [*range(400), *range(700, 1000)]
        assert rows.rdd.getNumPartitions() > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))  # no shuffle gathers the texts
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
