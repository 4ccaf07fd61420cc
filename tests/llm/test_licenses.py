import math
import random
import re
import textwrap
from collections import Counter
from pathlib import Path, PurePosixPath

import pytest

from muletrace.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from muletrace.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose, with_clashing_columns
from tests.support import table

SCHEMA = "doc_id long, repo string, path string, text string"
LICENSE_TEXTS = dict(reversed(TEMPLATES))
COMMON_LICENSES_DIR = Path("/usr/share/common-licenses")
LONG_TEXT = generate_prose(random.Random(6), 50_000)


def as_block_comment(text: str) -> str:
    return textwrap.indent(textwrap.fill(text, 70), " * ")


# Synthetic files: (repo, path, text, expected license, expected origin).
FILE_CASES = [
    (
        "app",
        "LICENSE",
        f"MIT License\n\nCopyright (c) 2020 Some Body\n\n{LICENSE_TEXTS['MIT']}",
        "MIT",
        "own",
    ),
    ("app", "main.c", "int main() {}", "MIT", "inherited"),
    ("app", "/src/./deep//er/x.c", None, "MIT", "inherited"),
    ("app", "vendor/lib/COPYING", LICENSE_TEXTS["GPL-3.0"], "GPL-3.0", "own"),
    ("app", "vendor/lib/src/a.c", "", "GPL-3.0", "inherited"),
    ("app", "vendor/library/a.c", "", "MIT", "inherited"),
    (
        "app",
        "vendor/lib/old.c",
        f"/*\n{as_block_comment(LICENSE_TEXTS['GPL-2.0'])}\n */\nint x;",
        "GPL-2.0",
        "own",
    ),
    (
        "app",
        "vendor/lib/less.c",
        as_block_comment(LICENSE_TEXTS["LGPL-3.0"]),
        "LGPL-3.0",
        "own",
    ),
    (
        "app",
        "two.c",
        f"// All rights reserved.\nint y = f(x);\n{LICENSE_TEXTS['BSD-2-Clause']}",
        "BSD-2-Clause",
        "own",
    ),
    (
        "app",
        "three.c",
        as_block_comment(LICENSE_TEXTS["BSD-3-Clause"]),
        "BSD-3-Clause",
        "own",
    ),
    (
        "app",
        "tag.py",
        "# SPDX-License-Identifier: Apache-2.0\nimport os",
        "Apache-2.0",
        "own",
    ),
    (
        "app",
        "essay.txt",
        f"{LONG_TEXT}\nThis essay is licensed under CC BY-NC 4.0.\n{LONG_TEXT}",
        "CC-BY-NC-4.0",
        "own",
    ),
    (
        "app",
        "story.txt",
        "She lost her driving license under the old bridge.",
        "MIT",
        "inherited",
    ),
    ("app", "closed/LICENSE.md", "Pay us first.", UNRECOGNISED, "inherited"),
    ("app", "closed/secret.c", "int z;", UNRECOGNISED, "inherited"),
    ("app", "tools/license.py", "print(1)", "MIT", "inherited"),
    ("app", None, "int w;", None, "none"),
    ("other", "main.c", "int main() {}", None, "none"),
    (
        "other",
        "photo.txt",
        "Copyright 2021 Example Ltd. All rights reserved.",
        RIGHTS_RESERVED,
        "own",
    ),
    (None, "LICENCE.txt", LICENSE_TEXTS["ISC"], "ISC", "own"),
    (None, "", "", "ISC", "inherited"),
    *(
        (None, f"odd/{i}", text, "ISC", "inherited")
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ),
]


def test_files_use_own_license_or_inherit_from_nearest_ancestor(spark):
    rows = [(doc_id, *case[:3]) for doc_id, case in enumerate(FILE_CASES)]
    files = with_clashing_columns(
        table(spark, SCHEMA, *rows, rows[6], (None, *FILE_CASES[10][:3]))
    )
    actual = scan_licenses(files).collect()
    expected = [
        (doc_id, *case[3:])
        for doc_id, case in [
            *enumerate(FILE_CASES),
            (6, FILE_CASES[6]),
            (None, FILE_CASES[10]),
        ]
    ]
    assert Counter((row.doc_id, row.license, row.origin) for row in actual) == Counter(
        expected
    )
    assert {row.license_path for row in actual if row.license == "GPL-3.0"} == {
        "vendor/lib/COPYING"
    }


def detect_file_licenses(spark, files: list[tuple]) -> list[str | None]:
    rows = [(doc_id, "repo", *file) for doc_id, file in enumerate(files)]
    return [
        row.license
        for row in sorted(scan_licenses(table(spark, SCHEMA, *rows)).collect())
    ]


def test_file_notice_is_identified_or_unrecognised_and_overrides_directory_license(
    spark,
):
    notices = {
        "SPDX-License-Identifier: SSPL-1.0": "SSPL-1.0",
        "/* SPDX-License-Identifier: BUSL-1.1 */": "BUSL-1.1",
        "<!-- SPDX-License-Identifier: GPL-2.0-or-later -->": "GPL-2.0",
        "SPDX-License-Identifier: Proprietary": UNRECOGNISED,
        "SPDX-License-Identifier: (MIT AND GPL-3.0-only)": UNRECOGNISED,
        f"SPDX-License-Identifier: LicenseRef-Closed\n\nx = 1\n{LICENSE_TEXTS['MIT']}": UNRECOGNISED,
        "Licensed under CC BY-ND 4.0": "CC-BY-ND-4.0",
        "Licensed under CC BY-NC-SA 3.0": "CC-BY-NC-SA-3.0",
        "Licensed under CC BY 2.5": UNRECOGNISED,
        "Licensed under the Eclipse Public License, Version 2.0": "EPL-2.0",
        "Licensed under the Walled Garden Public License, Version 2.0": UNRECOGNISED,
        "Licensed under a private agreement between Example Ltd and its paying customers": UNRECOGNISED,
        "Released under the GNU General Public License": UNRECOGNISED,
        "This file is not licensed under the MIT License": UNRECOGNISED,
        LICENSE_TEXTS["MIT"].replace(
            "without restriction", "for non-commercial purposes"
        ): UNRECOGNISED,
        as_block_comment(LICENSE_TEXTS["Apache-2.0"]): "Apache-2.0",
        as_block_comment(LICENSE_TEXTS["MPL-2.0"]): "MPL-2.0",
    }
    actual = detect_file_licenses(
        spark,
        [
            ("LICENSE", LICENSE_TEXTS["ISC"]),
            *((f"{n}.txt", text) for n, text in enumerate(notices)),
        ],
    )
    assert dict(zip(notices, actual[1:])) == notices


@pytest.mark.skipif(
    not COMMON_LICENSES_DIR.exists(),
    reason="this system has no folder of common licences",
)
def test_detects_full_license_texts(spark):
    name_overrides = {"Artistic": UNRECOGNISED, "BSD": "BSD-3-Clause"}
    license_paths = sorted(
        path for path in COMMON_LICENSES_DIR.iterdir() if not path.is_symlink()
    )
    files = [
        (f"{path.name}/{name}", path.read_text())
        for path in license_paths
        for name in ("LICENSE", "terms.txt")
    ]
    expected = [
        name_overrides.get(path.name, re.sub(r"(-\d)$", r"\1.0", path.name))
        for path in license_paths
        for _ in range(2)
    ]
    assert detect_file_licenses(spark, files) == expected


def test_license_inheritance_matches_parent_directory_traversal(spark):
    rng = random.Random(23)
    folders = sorted(
        {PurePosixPath(*rng.choices("abc", k=rng.randint(1, 5))) for _ in range(120)}
    )
    folder_licenses = {
        folder: rng.choice(["MIT", "ISC", "MPL-2.0"])
        for folder in rng.sample(folders, 15)
    }
    files = [(f"{folder}/x.c", "") for folder in folders] + [
        (f"{folder}/LICENSE", LICENSE_TEXTS[name])
        for folder, name in folder_licenses.items()
    ]
    inherited = [
        next(
            (
                folder_licenses[ancestor]
                for ancestor in (folder, *folder.parents)
                if ancestor in folder_licenses
            ),
            None,
        )
        for folder in folders
    ]
    assert detect_file_licenses(spark, files) == [*inherited, *folder_licenses.values()]


def test_similarity_matches_tf_idf_cosine(spark):
    templates = {
        "A": "this license grants grants all use",
        "B": "this license forbids all use",
    }
    notice = "license grants all use to everyone"

    def count_terms(text: str) -> Counter:
        words = re.findall(r"\w+", text)
        return Counter([*words, *zip(words, words[1:])])

    def vectorize(text: str) -> dict:
        doc_freqs = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        weights = {
            t: (1 + math.log(n)) * (1 + math.log(3 / doc_freqs.get(t, 3)))
            for t, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        weight * vectorize(templates["A"]).get(term, 0)
        for term, weight in vectorize(notice).items()
    )
    actual = scan_licenses(
        table(spark, SCHEMA, (1, "r", "f", notice)), list(templates.items())
    ).first()
    assert (actual.license, actual.similarity) == ("A", pytest.approx(cosine))


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(table(spark, SCHEMA)).isEmpty()
