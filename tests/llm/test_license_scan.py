"""Whole licence texts, and the time that many notices take."""

from __future__ import annotations

import random
import time

import pytest

from sirocco.llm import license_scan
from sirocco.llm.license_texts import TEMPLATES


def invented_text(seed: int, words: int = 900) -> list[str]:
    """Words made up for the test, some of them as frequent as in real prose."""
    draw = random.Random(seed)
    return [f"w{int(draw.paretovariate(0.6)) % 700}" for _ in range(words)]


@pytest.fixture
def scanner(tmp_path):
    for name, seed in (("Foo-2", 1), ("Bar-1.1", 2)):
        (tmp_path / name).write_text(" ".join(invented_text(seed)))
    (tmp_path / "Foo").symlink_to(tmp_path / "Foo-2")
    texts = license_scan.texts_in(str(tmp_path))
    assert [name for name, _ in texts] == ["Bar-1.1", "Foo-2.0"]
    return license_scan.LicenseScanner([*TEMPLATES, *texts])


def test_whole_texts_inside_others(scanner):
    text, other = invented_text(1), invented_text(3, 5000)
    assert scanner.scan(" ".join(other)) == []
    assert scanner.scan(" ".join(other[:2000] + text + other[2000:])) == [("Foo-2.0", 1.0, 2000)]
    edited = text[:300] + ["added"] * 60 + text[300:500] + text[530:]
    [(name, score, at)] = scanner.scan(" ".join(other[:100] + edited + other[100:]))
    assert name == "Foo-2.0" and 0.9 < score < 1 and abs(at - 100) < 60
    assert scanner.scan(" ".join(text[:600])) == []
    assert {name for name, *_ in scanner.scan(" ".join(text + other + invented_text(2)))} == {"Foo-2.0", "Bar-1.1"}


def test_missing_folder_has_no_texts(tmp_path):
    assert license_scan.texts_in(str(tmp_path / "none")) == []


def test_time_grows_with_the_number_of_notices():
    scanner, notice = license_scan.LicenseScanner(), "Released under the MIT License. Some words follow here. "

    def seconds(count: int) -> float:
        start = time.process_time()
        assert [name for name, *_ in scanner.scan(notice * count)] == ["MIT"]
        return time.process_time() - start

    seconds(200)
    assert seconds(8000) < 16 * seconds(1000)
