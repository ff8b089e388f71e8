import numpy as np
import pytest

from ctrforge.llm.separator_scan import document_tokens


def documents_of(ids, end_id):
    """(document, start, tokens, ended) of one file, id by id."""
    found, start = [], 0
    for at, one in enumerate(ids):
        if one == end_id:
            found.append((len(found), start, at - start, True))
            start = at + 1
    return found + ([(len(found), start, len(ids) - start, False)] if start < len(ids) else [])


@pytest.mark.parametrize("width", [2, 4])
def test_documents_match_a_plain_scan(spark, scratch, width):
    """Blocks of four ids: documents span blocks, end on their edges or are empty."""
    draw = np.random.default_rng(width)
    files = {"ends": [5, 5, 7, 5, 7, 7, 7, 5], "none": [1] * 11, "only": [5], "edge": [1, 1, 1, 5, 1, 1, 1, 1, 5],
             "random": draw.integers(3, 8, 300).tolist(), "long": [9] * 50 + [5] + [9] * 3}
    for name, ids in files.items():
        with open(f"{scratch}/{name}", "wb") as file:
            file.write(np.array(ids, dtype=f"<u{width}").tobytes() + (b"\x05" if name == "long" else b""))
    open(f"{scratch}/empty", "wb").close()
    found = {}
    for row in document_tokens(spark, scratch, end_id=5, width=width, block_tokens=4).collect():
        found.setdefault(row.path.rsplit("/", 1)[1], []).append(tuple(row)[1:])
    assert {name: sorted(rows) for name, rows in found.items()} == {name: documents_of(ids, 5) for name, ids in files.items()}
