import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.license_templates import TEMPLATES, LicenseTemplate
from shelfcast.llm.licenses import UNKNOWN, scan_licenses
from shelfcast.operators.lookups import BROADCAST_LIMIT_SETTING
from tests.llm.corpus import random_text
from tests.support import column, create_df, settings, collect_sorted

FILES_SCHEMA = "repo string, path string, text string"


def get_license_text(license_id: str) -> str:
    return max(
        (template.text for template in TEMPLATES if template.license == license_id),
        key=len,
    )


def header(license_id: str) -> str:
    # The copyright holder is fictional.
    lines = [
        "Copyright 2020 Example Co. All rights reserved.",
        "",
        *get_license_text(license_id).split("\n"),
    ]
    return "".join(f"# {line}\n" for line in lines) + "import os\n"


def test_file_notice_takes_precedence_over_nearest_license_file(spark):
    cases = [
        ("a", "LICENSE", f"MIT License\n\n{get_license_text('MIT')}", "MIT", "LICENSE"),
        ("a", "src/deep/x.py", "pass", "MIT", "LICENSE"),
        (
            "a",
            "lib/COPYING.txt",
            get_license_text("GPL-2.0"),
            "GPL-2.0",
            "lib/COPYING.txt",
        ),
        ("a", "lib/inner/y.c", None, "GPL-2.0", "lib/COPYING.txt"),
        ("a", "lib/inner/y.c", None, "GPL-2.0", "lib/COPYING.txt"),
        ("a", "lib/three.py", header("BSD-3-Clause"), "BSD-3-Clause", "lib/three.py"),
        ("a", "lib/two.py", header("BSD-2-Clause"), "BSD-2-Clause", "lib/two.py"),
        ("a", "library/new.py", header("GPL-3.0"), "GPL-3.0", "library/new.py"),
        ("a", "library/z.c", "", "MIT", "LICENSE"),
        ("a", "odd/LICENSE", "Ask us.", UNKNOWN, "odd/LICENSE"),
        ("a", "odd/below/x.c", "", UNKNOWN, "odd/LICENSE"),
        ("a", None, "no path", None, None),
        (
            "b",
            "lib/inner/y.c",
            "Renew your driving license before the summer.",
            None,
            None,
        ),
        (
            "b",
            "end",
            f"{random_text(0, 100_000)}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "end",
        ),
        ("b", "shut", "Notes.\nAll rights reserved.", "LicenseRef-Proprietary", "shut"),
        (None, "LICENSE-1", "SPDX-License-Identifier: ISC", "ISC", "LICENSE-1"),
        (
            None,
            "LICENSE-2",
            "SPDX-License-Identifier: Apache-2.0",
            "Apache-2.0",
            "LICENSE-2",
        ),
        (None, "tie", "x", "ISC", "LICENSE-1"),
    ]
    rows = [(i, *case[:3]) for i, case in enumerate(cases)]
    conflicting_columns = {name: F.lit(0) for name in ("license", "dir", "own", "file")}
    result_df = scan_licenses(
        create_df(spark, f"id int, {FILES_SCHEMA}", rows).withColumns(
            conflicting_columns
        )
    )
    assert collect_sorted(
        result_df.select("id", "license", "license_path", "inherited", "dir")
    ) == [
        (i, license_id, license_path, license_path and license_path != path, 0)
        for i, (_, path, _, license_id, license_path) in enumerate(cases)
    ]


def test_near_miss_licenses_are_classified_as_unknown(spark):
    # These license texts are synthetic, modeled on real ones.
    cases = [
        "Licensed under CC BY-ND 4.0",
        "Licensed under CC BY-NC-SA 4.0",
        "Licensed under CC BY 3.0",
        "This file is not licensed under the MIT License.",
        "Licensed under the Apache License, Version 1.1",
        "SPDX-License-Identifier: BSD-4-Clause",
        get_license_text("GPL-3.0").replace("version 3", "version 1"),
        get_license_text("Apache-2.0").replace(
            "Apache License, Version 2.0", "Mozilla Public License 1.1"
        ),
        "GNU LIBRARY GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\nTerms.\n\nCopies may be\n"
        "licensed under the GNU General Public License, version 2.",
        "Source License 1.1\n\nNo use in production. In four years it is\n"
        "licensed under the Apache License, Version 2.0.",
    ]
    rows = [("r", f"{i}/notes", text) for i, text in enumerate(cases)]
    result_df = scan_licenses(
        create_df(
            spark, FILES_SCHEMA, [*rows, ("r", "LICENSE", get_license_text("MIT"))]
        )
    )
    assert column(result_df, "license", "path") == [UNKNOWN] * len(cases) + ["MIT"]


def reference_cosine_similarities(text, templates):
    def count_terms(text: str) -> Counter:
        tokens = re.findall(r"[a-z]+|\d+", text.lower())
        return Counter([*tokens, *pairwise(tokens)])

    licenses = {template.license for template in templates}
    term_license_pairs = {
        (term, template.license)
        for template in templates
        for term in count_terms(template.text)
    }
    doc_freq = Counter(term for term, _ in term_license_pairs)

    def compute_normalized_tfidf(text: str) -> dict:
        idf = {
            term: math.log((len(licenses) + 1) / count)
            for term, count in doc_freq.items()
        }
        weights = {
            term: (1 + math.log(n)) * idf.get(term, 1)
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    text_vector = compute_normalized_tfidf(text)
    return [
        sum(
            w * text_vector.get(term, 0)
            for term, w in compute_normalized_tfidf(t.text).items()
        )
        for t in templates
    ]


def test_cosine_similarity_matches_reference_without_broadcast(spark):
    templates = [
        LicenseTemplate("A", "license to copy and to share"),
        LicenseTemplate("B", "license to sell"),
    ]
    notice = "a license to copy to copy and to share alike"
    expected, _ = reference_cosine_similarities(notice, templates)
    with settings(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        (row,) = scan_licenses(
            create_df(spark, FILES_SCHEMA, [("r", "f", notice)]), templates
        ).collect()
    assert (row.license, row.cosine) == ("A", pytest.approx(expected, abs=1e-6))


def test_scan_matches_nearest_ancestor_lookup_on_random_directory_trees(spark):
    notices = [
        "This code is released under the MIT License.",
        "Now licensed under the Apache License, Version 2.0.",
        "All of it is licensed under CC BY-SA 4.0.",
    ]
    license_ids = [template.license for template in TEMPLATES]
    best_matches = {
        notice: max(zip(reference_cosine_similarities(notice, TEMPLATES), license_ids))
        for notice in notices
    }
    rng = random.Random(0)
    files = []
    declared_licenses = {}
    for i in range(200):
        repo, depth = rng.choice("rs"), rng.randrange(5)
        directory = "".join(rng.choices(["a/", "ab/", "b/"], k=depth))
        path = f"{directory}{rng.choice(['LICENSE', *'fghijk'])}-{i}"
        notice = rng.choice([*notices, *[""] * 7])
        files.append((repo, path, f"{random_text(i, 9)}.\n{notice}"))
        if notice or "LICENSE" in path:
            declared_licenses[repo, path] = (
                *best_matches.get(notice, (0, UNKNOWN)),
                path,
            )
    rows = scan_licenses(create_df(spark, FILES_SCHEMA, files)).collect()
    assert len(rows) == len(files)
    for row in rows:
        ancestor_licenses = [
            (path.count("/"), match)
            for (repo, path), match in declared_licenses.items()
            if repo == row.repo
            and "LICENSE" in path
            and row.path.startswith(path.split("L")[0])
        ]
        nearest = max(ancestor_licenses)[1] if ancestor_licenses else (0, None, None)
        cosine, *license_and_path = declared_licenses.get((row.repo, row.path), nearest)
        assert [row.license, row.license_path] == license_and_path
        assert (row.cosine or 0) == pytest.approx(cosine, abs=1e-6)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_df(spark, FILES_SCHEMA, [])).collect() == []


def test_all_null_rows_get_null_license(spark):
    assert (
        collect_sorted(scan_licenses(create_df(spark, FILES_SCHEMA, [(None,) * 3] * 2)))
        == [(None,) * 6] * 2
    )
