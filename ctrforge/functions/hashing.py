"""Hashing helpers: the MD5 hashing trick and repeatable per-row random keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK53 = (1 << 53) - 1
_MASK63 = (1 << 63) - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def md5_bucket(value: Column | str, dim: int) -> Column:
    """The 128-bit MD5 digest of the UTF-8 text, as an unsigned integer, modulo ``dim``.

    The digest fits no Spark integer type, so the four 32-bit words are folded
    in: ``acc = (acc * 2^32 + word) % dim``. Exact for ``dim < 2^31``.
    """
    if not 0 < dim < 2 ** 31:
        raise ValueError("dim must be in (0, 2^31)")
    digest = F.md5(_col(value).cast("binary"))
    acc = F.lit(0).cast("long")
    for i in range(4):
        word = F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
        acc = F.pmod(acc * F.lit(1 << 32) + word, F.lit(dim).cast("long"))
    return acc.cast("int")


def row_hash(seed: int, salt: str, *cols: Column | str) -> Column:
    """A 63-bit non-negative hash of (seed, salt, columns).

    Deterministic and independent of partitioning; NULLs are marked so that
    moving a NULL between columns changes the hash.
    """
    parts: list[Column] = [F.lit(int(seed)), F.lit(salt)]
    for c in cols:
        cc = _col(c)
        parts.extend([cc, cc.isNull()])
    return F.xxhash64(*parts).bitwiseAND(F.lit(_MASK63))


def uniform_from_hash(h: Column) -> Column:
    """Map a hash to a double uniform on [0, 1) using its low 53 bits."""
    return h.bitwiseAND(F.lit(_MASK53)).cast("double") / float(1 << 53)


def content_digest(*values: Column) -> Column:
    """128 bits that stand for some text columns; NULL equals NULL and differs from empty text.

    Each value follows its length, so that no two different rows give one text.
    """
    fields = [F.coalesce(F.concat(F.length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.unhex(F.md5(F.concat(*fields)))
