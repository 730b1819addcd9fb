"""The labels of held-out documents must not reach the models that the jobs train."""

from __future__ import annotations

import random
import zlib

import pytest

from marinecarbon.llm import queries

JOBS = {"languages": (3, 1), "toxicity": (4, 2), "quality": (3, 1)}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """For each job, a folder of invented documents, and one with other labels on the held-out ones."""
    draw = random.Random(4)
    rows = []
    for i in range(160):
        bad, lang = i % 4 == 0, "xy"[i % 2]
        words = ["".join(draw.choices("abcde" if lang == "x" else "vwxyz", k=5)) for _ in range(30)]
        rows.append((i, (" rotten " if bad else " ").join(words).upper() if bad else " ".join(words), lang, int(bad)))
    out = {}
    for job, (parts, held) in JOBS.items():
        for changed in (False, True):
            swap = [changed and zlib.crc32(str(r[0]).encode()) % parts == held for r in rows]
            folder = tmp_path_factory.mktemp(f"{job}{changed}")
            spark.createDataFrame([(i, t, "z" if s else g) for (i, t, g, _), s in zip(rows, swap)],
                                  "doc_id bigint, text string, lang string").write.parquet(f"{folder}/documents.parquet")
            spark.createDataFrame([(i, b ^ s, 1 - (b ^ s)) for (i, _, _, b), s in zip(rows, swap)],
                                  "doc_id bigint, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
            out[job, changed] = str(folder)
    return out


@pytest.mark.parametrize("job", JOBS)
def test_held_out_labels_change_nothing(spark, folders, job):
    one, other = (sorted(map(tuple, getattr(queries, job)(spark, folders[job, changed]).collect())) for changed in (False, True))
    parts, held = JOBS[job]
    assert one == other and len(one) == 160 and len({r[-1] for r in one}) > 1
    assert all(r[1] == (zlib.crc32(str(r[0]).encode()) % parts == held) for r in one)
