"""Reading archives from a folder of files made up for the test, odd names included."""

from __future__ import annotations

import hashlib
import os

from balancete.sources.folder import scan_archives


def test_archives_are_found_under_their_plain_names(spark, scratch_dir):
    files = {"raw/b 1/2025_1T2025/a b.zip": b"one", "raw/b 1/2025_1T2025/_hidden.ZIP": b"two" * 9, "raw/.x/n.zip": b"",
             "raw/k=v/2024_4T2024_retificado/100%20é.Zip": b"x" * 5_000_000, "top.zip": b"t", "raw/b 1/leia.txt": b"no",
             "raw/zip": b"no"}
    for path, content in files.items():
        os.makedirs(os.path.dirname(f"{scratch_dir}/{path}"), exist_ok=True)
        with open(f"{scratch_dir}/{path}", "wb") as file:
            file.write(content)
    found = {r["path"]: (r["ano"], r["trimestre"], r["length"], r["sha256"]) for r in scan_archives(spark, scratch_dir).collect()}
    periods = {"raw/b 1/2025_1T2025/a b.zip": (2025, "1T2025"), "raw/b 1/2025_1T2025/_hidden.ZIP": (2025, "1T2025"),
               "raw/k=v/2024_4T2024_retificado/100%20é.Zip": (2024, "4T2024")}
    assert found == {p: (*periods.get(p, (None, None)), len(c), hashlib.sha256(c).hexdigest())
                     for p, c in files.items() if p.lower().endswith(".zip")}


def test_an_empty_folder_has_no_archives(spark, scratch_dir):
    assert scan_archives(spark, scratch_dir).isEmpty()
