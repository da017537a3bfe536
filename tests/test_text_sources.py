"""Tab-separated text sources: header consumed, every field text, quotes kept as data."""

import os

from widetable.sources.text import read_lines, read_tsv


def test_tsv_reads_header_and_keeps_quotes(spark, tmp_dir):
    # Made-up programme lines, including a stray quote and an empty field.
    lines = [
        "program_id\ttelecast_key\tprogram_name\tepisode_name",
        '1\t10\tO\'Brennan\'s "Table\tpilot',
        "2\t20\tWild Lantern\t",
        "3\t30\tQuiet Harbor\tEpisode 2",
    ]
    path = os.path.join(tmp_dir, "programs.tsv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    df = read_tsv(spark, path)
    assert df.columns == ["program_id", "telecast_key", "program_name", "episode_name"]
    assert all(t == "string" for _, t in df.dtypes)
    rows = sorted(tuple(r) for r in df.collect())
    assert rows[0] == ("1", "10", 'O\'Brennan\'s "Table', "pilot")
    assert rows[1][3] == ""
    assert read_lines(spark, path).count() == len(lines)


def test_empty_delivery_has_no_rows(spark, tmp_dir):
    from widetable.sources.text import read_typed_tsv

    schema = spark.createDataFrame([], "id long, name string").schema
    open(f"{tmp_dir}/empty.tsv", "w").close()
    rows = read_typed_tsv(spark, tmp_dir, schema)
    assert rows.schema == schema and rows.count() == 0
