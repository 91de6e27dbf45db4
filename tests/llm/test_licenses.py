import json
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulwatt.llm import jobs, licenses
from haulwatt.llm.license_templates import TEMPLATES, Template
from haulwatt.llm.words import WordBuffer, split_words
from tests.llm.corpus import (
    document,
    count_row_values,
    make_edge_case_documents,
    generate_prose,
    run_sql,
)
from tests.support import records

INDEX = licenses.LicenseIndex(TEMPLATES, min_coverage=0.75, band=12)
MIT_GRANT = max(
    (template.text for template in TEMPLATES if template.license == "MIT"), key=len
)


def scan(text):
    (matches,) = INDEX.scan([text.encode()])
    return [
        (name, round(coverage, 2), text[start:end])
        for name, coverage, start, end in matches
    ]


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_each_template_matches_only_its_own_license(template):
    notice = template.text.replace("{", "").replace("}", "").rstrip(".")
    assert scan(f"{generate_prose(1, 50, 'fr')} {notice}. {generate_prose(2, 50)}") == [
        (template.license, 1, notice)
    ]


def test_detects_reflowed_and_reworded_notice_with_partial_coverage():
    reworded = (
        MIT_GRANT.upper()
        .replace("ANY PERSON", "EVERY NATURAL OR LEGAL PERSON")
        .replace("MERGE, PUBLISH, ", "")
    )
    commented = reworded.replace(", ", ",\n * ")
    assert len(MIT_GRANT.replace("/", " ").split()) == 87
    assert scan(f"/* {commented} */") == [
        ("MIT", round(84 / 87, 2), commented.rstrip("."))
    ]


def test_ignores_fragments_and_near_misses():
    assert scan(MIT_GRANT[:200]) == []
    assert (
        scan(
            "Released under the Beerware License. Licensed under the Apache License, Version 1.1."
        )
        == []
    )
    assert scan("Not all rights are reserved; small rights reserved.") == []


def test_ignores_license_mentions_but_detects_tags():
    assert (
        scan(
            "It means either the GNU General Public License, Version 2.0, or the MIT License."
        )
        == []
    )
    matches = scan(
        "// SPDX-License-Identifier: GPL-2.0-only\nText is available under CC BY-SA 3.0."
    )
    assert [name for name, _, _ in matches] == ["GPL-2.0", "CC-BY-SA-3.0"]


# Full license texts shipped with Debian, as file name -> SPDX identifier.
FULL_TEXTS = {
    **{
        name: name
        for name in (
            "Apache-2.0",
            "CC0-1.0",
            "GFDL-1.2",
            "GFDL-1.3",
            "LGPL-2.1",
            "MPL-1.1",
            "MPL-2.0",
        )
    },
    **{name: f"{name}.0" for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")},
    "Artistic": "Artistic-1.0-Perl",
    "BSD": "BSD-3-Clause",
}


@pytest.mark.parametrize("file_name", FULL_TEXTS)
def test_full_text_matches_own_license_and_not_referenced_licenses(file_name):
    if not (file := Path("/usr/share/common-licenses", file_name)).exists():
        pytest.skip("this system has no such text")
    names = {name for name, _, _ in scan(file.read_text(encoding="utf-8"))}
    assert names - {"LicenseRef-All-Rights-Reserved"} == {FULL_TEXTS[file_name]}


@pytest.mark.parametrize(
    "template", TEMPLATES[::3], ids=lambda template: template.license
)
def test_scan_matches_unbanded_alignment_against_all_templates(template):
    # Deliberately corrupt the notice with random word deletions, substitutions and insertions.
    rng = random.Random(template.text)
    notice = split_words(template.text.encode())
    edited = [
        rng.choices([word, b"", b"other", word + b" more"], [30, 1, 1, 1])[0]
        for word in notice
    ]
    text = f"{generate_prose(1, 9)} {b' '.join(edited).decode()} {generate_prose(2, 9)}"
    words = split_words(text.encode())
    alignments = (
        licenses.align(split_words(candidate.text.encode()), words, 0, 999)
        for candidate in TEMPLATES
    )
    matches = [
        match
        for template_index, alignment in enumerate(alignments)
        if (match := INDEX._judged(template_index, *alignment))
    ]
    expected = [
        (match.license, round(match.coverage, 2))
        for match in licenses._resolve_overlapping_matches(matches)
    ]
    assert [actual[:2] for actual in scan(text)] == expected


def test_breaks_ties_by_license_name():
    index = licenses.LicenseIndex(
        [Template(name, "you may use this as you like") for name in "BA"], 0.75, 12
    )
    assert index.scan([b"You may use this as you like"]) == [[("A", 1, 0, 28)]]


def test_reports_separate_span_for_each_notice():
    matches = scan(
        "© Åsa. All rights reserved. Licensed under CC BY-NC 4.0. All rights reserved"
    )
    spans = [span for _, _, span in matches]
    assert spans == [
        "All rights reserved",
        "Licensed under CC BY-NC 4.0",
        "All rights reserved",
    ]


@settings(deadline=None)
@given(
    st.text("ab ", max_size=40),
    st.text("abcd", min_size=19, max_size=19),
    st.text("ab ", max_size=40),
)
def test_winnowing_selects_common_fingerprint_for_long_shared_passage(
    prefix, shared, suffix
):
    left_hashes, right_hashes = (
        licenses.winnow(WordBuffer([text.encode()]))[1]
        for text in (prefix + shared + suffix, f"x{shared}y")
    )
    assert len(np.intersect1d(left_hashes, right_hashes))


@settings(deadline=None)
@given(st.text("abc", max_size=12), st.text("abc", max_size=12))
def test_wide_band_matches_full_alignment_score(template, words):
    scores = np.zeros((len(template) + 1, len(words) + 1), int)
    for i, j in np.ndindex(len(template), len(words)):
        match_score = 2 if template[i] == words[j] else -1
        scores[i + 1, j + 1] = max(
            0, scores[i, j] + match_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    score, matched = licenses.align(template, words, diagonal=0, band=12)
    assert score == scores.max()
    assert all(template[i] == words[j] for i, j in matched.items())


def test_rejects_template_too_short_to_index():
    with pytest.raises(ValueError, match="too short"):
        licenses.LicenseIndex([Template("X", "MIT")], 0.75, 12)


def test_job_handles_edge_cases_and_scans_long_texts_in_full(spark, corpus):
    long_text = generate_prose(3, 60_000) + "\nReleased under the MIT License."
    rows = [*make_edge_case_documents(), document(1, long_text)]
    result = records(jobs.license_scan(spark, corpus(documents=rows)))
    assert count_row_values(result, "doc_id") == count_row_values(rows, "doc_id")
    (matched_row,) = (row for row in result if row["n_matches"])
    span = {"start": len(long_text) - 31, "end": len(long_text) - 1}
    assert json.loads(matched_row["matches"]) == [
        {"license": "MIT", "coverage": 1.0, **span}
    ]


def test_detects_all_sample_notices_without_false_positives(spark, sample_dir):
    phrases = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "licensed under the GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "Released under the MIT License",
    }
    expected = {
        row["doc_id"]: ",".join(
            name for name, phrase in phrases.items() if phrase in row["text"]
        )
        or None
        for row in run_sql(sample_dir, "FROM documents").to_pylist()
    }
    assert any(expected.values())
    assert {
        row["doc_id"]: row["licenses"]
        for row in records(jobs.license_scan(spark, sample_dir))
    } == expected
