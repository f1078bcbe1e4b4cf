"""Reading members of real tar files in place."""

from __future__ import annotations

import io
import tarfile

import pytest

from sitegap.sources.tar_files import archive_members, read_tar_lines

# Made up for the test: empty lines, carriage returns, no line feed at the end, text beyond ASCII, a long line.
TEXT = "first\n\nthird\r\nnaïve 🙂 same line\n" + "long " * 500 + "\n\nlast"


def archive(path, members):
    with tarfile.open(path, "w") as tar:
        for name, text in members:
            info = tarfile.TarInfo(name)
            info.size = len(text.encode())
            tar.addfile(info, io.BytesIO(text.encode()))
    return str(path)


@pytest.mark.parametrize("split_bytes", [1, 7, 64, 10**6])
def test_splits_do_not_change_lines(spark, tmp_path, split_bytes):
    member = "list.json"
    archive(tmp_path / "a.tar", [("x/other.json", "no\n"), ("old/list.json", TEXT if split_bytes > 1 else TEXT[:40]), ("list.json", "second\n")])
    archive(tmp_path / "b.tar", [("list.json.bak", "no\n"), ("List.json", "no\n")])
    archive(tmp_path / "c.tar", [("d/" * 80 + "list.json", "\n"), ("x", "")])
    archive(tmp_path / "d.tar", [("list.json", "")])
    (tmp_path / "notes.txt").write_text("not an archive")
    rows = read_tar_lines(spark, str(tmp_path), str(tmp_path / "out"), member, split_bytes).collect()
    got = sorted((r.archive_path[-5:], r.member_name, r.line_no, r.line) for r in rows)
    expected = (TEXT if split_bytes > 1 else TEXT[:40]).split("\n")
    assert got == [("a.tar", "old/list.json", i, line) for i, line in enumerate(expected, 1)] + \
        [("c.tar", "d/" * 80 + "list.json", 1, "")]


def test_missing_and_damaged_archives_are_named(spark, tmp_path):
    whole = archive(tmp_path / "whole.tar", [("list.json", "x" * 5000)])
    damaged = tmp_path / "damaged.tar"
    damaged.write_bytes(open(whole, "rb").read()[:3000])
    with pytest.raises(ValueError, match="damaged.tar"):
        archive_members(str(damaged))
    with pytest.raises(ValueError, match="damaged.tar"):
        read_tar_lines(spark, str(tmp_path), str(tmp_path / "out"))
    with pytest.raises(FileNotFoundError, match="nowhere.tar"):
        read_tar_lines(spark, str(tmp_path / "nowhere.tar"), str(tmp_path / "out"))
    damaged.write_bytes(b"no tar file at all" * 100)
    with pytest.raises(ValueError, match="damaged.tar"):
        archive_members(str(damaged))
