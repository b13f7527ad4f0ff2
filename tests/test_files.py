"""Tests for file operations backed by the Hadoop FileSystem API."""

from __future__ import annotations

from skyledger.sources.files import Folder


def test_list_preserves_special_characters_and_skips_hidden_entries(spark, tmp_path):
    visible_names = ["100%25", "a, b", "hour=2024-11-01T00", "two\nlines"]
    for name in (*visible_names, "_SUCCESS", ".hidden"):
        (tmp_path / name).mkdir()
    assert Folder(spark, str(tmp_path)).list() == visible_names


def test_list_returns_no_entries_for_empty_or_missing_folder(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    assert folder.list() == folder.list("missing") == []
