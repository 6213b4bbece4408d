"""Labels that the model disagrees with."""

from __future__ import annotations

import random

from classkit.plans.label_review import cross_fitted, suspect_mail_labels
from classkit.plans.mail_queries import attach_labels


def made_up(rng: random.Random, spam: bool) -> str:
    return " ".join(rng.choices(["win", "prize", "click"] if spam else ["minutes", "agenda", "report"], k=20) + rng.choices("abcdef", k=5))


def test_wrong_labels_stand_out_and_copies_agree(spark):
    """Made-up mails; every tenth has the wrong label, and every text comes twice with different labels now and then."""
    rng = random.Random(5)
    files, lines, wrong = [], [], set()
    for i in range(300):
        spam = i % 2 == 0
        content = made_up(rng, spam)
        for copy in (i, 1000 + i):
            path = f"file:///m/TRAIN_{copy}.eml"
            files.append((path, content))
            if rng.random() < 0.1:
                wrong.add(path)
            lines.append((f"{copy},{int(spam != (path in wrong))}",))
    files += [("file:///m/OTHER_1.eml", "win"), ("file:///m/TRAIN_0.eml", files[0][1])]
    found = cross_fitted(spark.createDataFrame(files, "path string, content string"), spark.createDataFrame(lines, "line string")).collect()
    margins = {r.path: r.margin for r in found}
    assert len(found) == 600 and "file:///m/OTHER_1.eml" not in margins
    assert all(margins[f"file:///m/TRAIN_{i}.eml"] == margins[f"file:///m/TRAIN_{1000 + i}.eml"] for i in range(300))
    assert {r.path for r in found if (r.margin > 0) != (r.label == 1)} == wrong


def test_every_labelled_mail_is_scored(spark, sf0001, scratch_dir):
    found = suspect_mail_labels(spark, sf0001, f"{scratch_dir}/out")
    assert found.columns == ["path", "label", "margin", "suspect"]
    labelled = {(r.path, r.label) for r in attach_labels(spark, sf0001).select("path", "label").collect() if "TRAIN_" in r.path}
    assert {(r.path, r.label) for r in found.collect()} == labelled
    written = [abs(r.margin) for r in spark.read.parquet(f"{scratch_dir}/out/suspects").collect()]
    assert len(written) == found.where("suspect").count() > 0
    assert written == sorted(written, reverse=True)
