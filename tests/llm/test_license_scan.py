import random
import re
from collections import Counter

import pytest

from helioframe.llm.license_scan import min_bands_for_recall, scan_licenses
from helioframe.llm.license_templates import TEMPLATES
from tests.llm.support import (
    documents,
    generate_prose,
    uses_python_workers,
    with_clashing_columns,
)


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:], strict=False))


def brute_force(text):
    max_containment = {}
    text_shingles = shingles(text)
    for template in TEMPLATES:
        template_shingles = shingles(template.wording)
        max_containment[template.license] = max(
            max_containment.get(template.license, 0),
            len(template_shingles & text_shingles) / len(template_shingles),
        )
    return {
        name: containment
        for name, containment in max_containment.items()
        if containment >= 0.8
    }


@pytest.mark.parametrize(("similarity", "rows"), [(1 / 6, 1), (0.5, 2)])
def test_band_count_is_minimal_for_target_recall(similarity, rows):
    bands = min_bands_for_recall(similarity, rows, 0.999)
    assert (
        (1 - similarity**rows) ** bands <= 0.001 < (1 - similarity**rows) ** (bands - 1)
    )


def test_detects_every_template_at_varied_offsets(spark):
    rng = random.Random(1)
    license_texts = [template.wording for template in TEMPLATES]
    license_texts += [
        TEMPLATES[1].wording.replace("person", "human being"),
        TEMPLATES[1].wording[:80],
        "no rights reserved",
    ]
    texts = [
        f"{generate_prose(rng, words_before)} {license_text} {generate_prose(rng, words_after)}"
        for license_text in license_texts
        for words_before, words_after in ((0, 0), (1, 30), (22, 0), (43, 9), (64, 50))
    ]
    result = scan_licenses(documents(spark, texts))
    actual = {
        row.doc_id: {match.license: match.containment for match in row.matches}
        for row in result.collect()
    }
    assert actual == {doc_id: brute_force(text) for doc_id, text in enumerate(texts)}
    assert not uses_python_workers(result)


def test_handles_edge_case_rows(spark):
    long_text = (
        generate_prose(random.Random(2), 100_000)
        + " released UNDER the mit\nlicense; all rights reserved"
    )
    docs = documents(
        spark,
        [None, "", "two words", "CC BY-SA 4.0", "CC BY-SA 4.0", long_text],
        [0, 1, 2, 3, 3, None],
    )
    rows = scan_licenses(
        with_clashing_columns(docs, "words", "start", "license", "matches")
    ).collect()
    assert Counter((row.doc_id, tuple(row.licenses), row.terms) for row in rows) == {
        **{(doc_id, (), None): 1 for doc_id in range(3)},
        (3, ("CC-BY-SA-4.0",), "copyleft"): 2,
        (None, ("All-Rights-Reserved", "MIT"), "restricted"): 1,
    }
    assert scan_licenses(documents(spark, [])).collect() == []
