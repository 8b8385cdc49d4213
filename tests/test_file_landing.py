import random

from hivewatch.streaming.landing import LINES_PER_FILE, start_file_landing


def test_landed_lines_keep_their_numbers(spark, scratch, tmp_path):
    # Invented lines, blank ones and carriage returns included; small splits cut each file into blocks.
    draw = random.Random(4)
    files = {f"2026-03-0{d}_1{h}.txt": [draw.choice(["", "a,b\r", "é" * 40, "s1,true"]) + str(i % 3) * (i % 5) for i in range(300)]
             for d in (1, 2) for h in (0, 1)}
    names = sorted(files)

    def land(name, runs):
        for files_a_batch, chosen in runs:
            for file in chosen:
                (tmp_path / file).write_bytes("".join(line + "\n" for line in files[file]).encode())
            start_file_landing(spark, str(tmp_path), f"{scratch}/{name}", f"{scratch}/{name}-checkpoint",
                               max_files_per_trigger=files_a_batch).awaitTermination()
        return {(r.source_file, r.line_no, r.offset, r.line) for r in spark.read.parquet(f"{scratch}/{name}").collect()}

    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        found = land("in-two-runs", [(1, names[:2]), (2, names[2:])])
        assert land("at-once", [(None, [])]) == found
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == {(name, i + 1, int("".join(filter(str.isdigit, name))) * LINES_PER_FILE + i + 1, line)
                     for name in names for i, line in enumerate(files[name])}
    assert [r[0] for r in sorted(found, key=lambda r: r[2])] == [name for name in names for _ in files[name]]
