"""Tests for license detection and license text normalisation."""

import hashlib
import textwrap

from chaintally.llm.license_texts import ALL_RIGHTS_RESERVED, TEXTS
from chaintally.llm.licenses import default_catalogue, read_catalogue, scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table, with_edge_case_ids
from tests.support import collect_sorted_tuples


def scan_texts(spark, texts, *columns: str) -> list[tuple]:
    result_df = scan_licenses(
        table(spark, "documents", enumerate(texts)), default_catalogue(spark)
    )
    return [row[1:] for row in collect_sorted_tuples(result_df, "doc_id", *columns)]


def test_full_text_match_ignores_formatting(spark, any_lookup_size):
    # The copyright lines are synthetic.
    mit, bsd = TEXTS["MIT"], TEXTS["BSD-3-Clause"]
    mit_variant = mit.replace("sublicense", "sub-\nlicence").replace(
        "and associated", "& associated"
    )
    expected = {
        f"The MIT Licence (MIT)\n\nCopyright (c) 2019 A. Person\n{mit_variant}": "MIT",
        textwrap.indent(textwrap.fill(mit.upper(), 33), " * ").replace(
            "\n", "\r\n"
        ): "MIT",
        f"© A Firm\r\nAll rights reserved.\r\n{bsd.replace('HOLDER', 'OWNER')}": "BSD-3-Clause",
        bsd.replace("1.", "*").replace("2.", "(b)").replace('"', "”"): "BSD-3-Clause",
        TEXTS["Apache-2.0"].replace("http:", "https:"): "Apache-2.0",
        mit.replace("free of charge", "for a fee"): None,
        f"{mit}\nExcept on Sundays.": None,
    }
    assert scan_texts(spark, expected, "whole_text_license") == [
        (name,) for name in expected.values()
    ]


def test_notices_must_match_a_full_line_or_paragraph(spark):
    expected = {
        f"{prose(1, 100_000)}\nReleased under the MIT License.": (
            ["MIT"],
            "permissive",
        ),
        "x\n\nThis work is licensed under the GNU\nGeneral Public License, version 3.\n \ny": (
            ["GPL-3.0"],
            "copyleft",
        ),
        "Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0.": (
            ["Apache-2.0", "CC-BY-NC-4.0"],
            "non-commercial",
        ),
        "x\nAll rights reserved.\nAll rights reserved.": (
            [ALL_RIGHTS_RESERVED],
            "proprietary",
        ),
        "Not released under the MIT License.": ([], None),
    }
    assert scan_texts(spark, expected, "licenses", "category") == list(
        expected.values()
    )


def test_detects_licenses_in_source_file_headers(spark):
    gpl_header = (
        "This program is free software; you can redistribute it and/or modify it under the\n"
        "terms of the GNU General Public License as published by the Free Software Foundation;\n"
        "either version 2 of the License, or (at your option) any later version.\n"
    )
    expected = {
        "SPDX-License-Identifier: MIT\n": ["MIT"],
        "SPDX-License-Identifier: LGPL-3.0-or-later\n": ["LGPL-3.0"],
        "SPDX-License-Identifier: MIT-0\n": [],
        gpl_header: ["GPL-2.0"],
        gpl_header.replace("GNU", "GNU Affero").replace("2", "3"): ["AGPL-3.0"],
        TEXTS["Apache-2.0"]: ["Apache-2.0"],
    }
    source_files = [
        textwrap.indent(header, "# ", bool) + "\nprint(1)\n" for header in expected
    ]
    assert scan_texts(spark, source_files, "licenses") == [
        (names,) for names in expected.values()
    ]


def test_custom_license_directory_extends_catalogue(spark, tmp_path):
    # Use synthetic text in place of the real license texts.
    for seed, name in enumerate(["GPL-3.0-only.txt", "House-1.0"]):
        (tmp_path / name).write_text(prose(seed, 3000))
    texts = [
        prose(0, 3000).upper(),
        textwrap.fill(prose(1, 3000)),
        TEXTS["MIT"],
        prose(2),
    ]
    catalogue_df = default_catalogue(spark).union(read_catalogue(spark, str(tmp_path)))
    result_df = scan_licenses(table(spark, "documents", enumerate(texts)), catalogue_df)
    assert collect_sorted_tuples(
        result_df, "doc_id", "whole_text_license", "category"
    ) == [
        (0, "GPL-3.0-only", "copyleft"),
        (1, "House-1.0", None),
        (2, "MIT", "permissive"),
        (3, None, None),
    ]


def test_handles_edge_case_rows_with_empty_catalogue(spark):
    rows = with_edge_case_ids(EDGE_CASE_TEXTS)
    result_df = scan_licenses(
        table(spark, "documents", rows), default_catalogue(spark).limit(0)
    )
    digests = collect_sorted_tuples(result_df, "doc_id", "canonical_digest", "licenses")
    assert len(digests) == len(set(rows))
    for doc_id, canonical in [(0, b""), (1, b""), (2, b""), (5, b"lead trail")]:
        assert (doc_id, hashlib.sha256(canonical).hexdigest(), []) in digests
