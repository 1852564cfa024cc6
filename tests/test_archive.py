"""Log positions rebuilt from stored snapshots equal a replay of the whole log, and read no older segments."""

from helpers import change, image, rows_of, tables
from ledgerline.operators import archive
from ledgerline.operators.archive import lines_at, write_line_archive
from ledgerline.operators.changes import snapshot_as_of
from ledgerline.sources.tables import Tables


def test_any_position_equals_a_full_replay(spark, tables_dirs, tmp_path):
    for n, tables_dir in enumerate(tables_dirs):
        t, path = Tables(spark, tables_dir), str(tmp_path / str(n))
        write_line_archive(t.invoice_lines, t.line_changes, path, segments=6, per_snapshot=2)
        first, last = t.line_changes.selectExpr("min(seq)", "max(seq)").first()
        for seq in (first - 5, first, first + (last - first) // 3, first + (last - first) * 4 // 5, last, last + 1000):
            assert rows_of(lines_at(spark, path, seq)) == rows_of(snapshot_as_of(t.invoice_lines, t.line_changes, seq)), (tables_dir, seq)


def test_only_segments_since_the_snapshot_are_read(spark, tmp_path):
    changes = [change(seq, "insert", invoice_id=seq, new=image(1, "A")) for seq in range(80)]
    t, path = tables(spark, line_changes=changes + changes[:9]), str(tmp_path / "archive")
    write_line_archive(t.invoice_lines, t.line_changes, path, segments=8, per_snapshot=4)
    for folder in (tmp_path / "archive" / "log").glob("segment=[01237]"):
        folder.rename(tmp_path / folder.name)  # a read of any of these would now lack rows
    assert sorted(r.invoice_id for r in lines_at(spark, path, 64).collect()) == list(range(65))


def test_empty_tables(spark, tmp_path):
    t = tables(spark)
    write_line_archive(t.invoice_lines, t.line_changes, str(tmp_path / "none"), segments=4, per_snapshot=2)
    assert lines_at(spark, str(tmp_path / "none"), 3).count() == 0


def test_snapshots_are_not_replayed_one_after_the_other(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "lines_at", None)
    t = tables(spark, line_changes=[change(seq, "insert", invoice_id=seq, new=image(1, "A")) for seq in range(8)])
    archive.write_line_archive(t.invoice_lines, t.line_changes, str(tmp_path / "once"), segments=4, per_snapshot=2)
    assert lines_at(spark, str(tmp_path / "once"), 5).count() == 6
