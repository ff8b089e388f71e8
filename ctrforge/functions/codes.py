"""Code mappings and text extractors as Column expressions (X4-X7, X11-X15)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Raw ad product names and their two-digit product codes (case-sensitive).
PRODUCT_CODES = {
    "01": ["mba", "nor", "banner", "mbw"],
    "02": ["sky", "mbb", "sky_m"],
    "03": ["ico", "ico_m"],
    "04": ["scn"],
    "05": ["nct", "mct"],
    "07": ["pnt", "mnt"],
}

#: Raw platform names and their platform codes (case-sensitive).
PLATFORM_CODES = {
    "01": ["web", "w", "W"],
    "02": ["mobile", "m", "M"],
}

#: Text given to unknown codes; it is a value, not NULL.
UNKNOWN_CODE = "null"

#: Script types merged into another before encoding.
SCRIPT_TYPE_MERGE = {"14": "03"}

#: First IP-like substring: digit runs separated by any single character.
#: The separators are deliberately unescaped, so "1234567" matches itself.
FIRST_IP_PATTERN = r"[0-9]+.[0-9]+.[0-9]+.[0-9]+"

#: Raw value of the first "code" member of a JSON object: a quoted string
#: with its quotes, or an unquoted token up to a comma, closing brace or end.
BROWSER_CODE_PATTERN = r'^\s*\{.*?"code":("(?:[^"\\]|\\.)*"|[^,}]*)'

_DOTTED_QUAD = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_codes(value: Column | str, mapping: dict[str, list[str]],
              default: str = UNKNOWN_CODE) -> Column:
    v = _col(value)
    expr = None
    for code, names in mapping.items():
        cond = v.isin(*names)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(default))


def product_code(ad_product: Column | str) -> Column:
    """mba, nor, banner, mbw -> '01'; ...; anything else the text 'null'."""
    return map_codes(ad_product, PRODUCT_CODES)


def platform_code(platform: Column | str) -> Column:
    """web, w, W -> '01'; mobile, m, M -> '02'; else the text 'null'."""
    return map_codes(platform, PLATFORM_CODES)


def browser_code(browser: Column | str) -> Column:
    """Raw JSON value of ``code``, quotes kept; '' when absent."""
    return F.regexp_extract(_col(browser), BROWSER_CODE_PATTERN, 1)


def first_ip(remote_ip: Column | str) -> Column:
    """First IP-like substring, '' when none."""
    return F.regexp_extract(_col(remote_ip), FIRST_IP_PATTERN, 0)


def ipv4_to_long(ip: Column | str) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for four dotted decimal octets 0-255, else NULL."""
    v = _col(ip)
    octets = [F.regexp_extract(v, _DOTTED_QUAD, i).try_cast("long") for i in range(1, 5)]
    valid = v.rlike(_DOTTED_QUAD)
    for o in octets:
        valid = valid & (o <= 255)
    value = (octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3])
    return F.when(valid, value)


def merge_script_type(script_tp_code: Column | str,
                      mapping: dict[str, str] = SCRIPT_TYPE_MERGE) -> Column:
    """Replace merged script types ('14' is read as '03')."""
    v = _col(script_tp_code)
    expr = v
    for old, new in mapping.items():
        expr = F.when(v == old, F.lit(new)).otherwise(expr)
    return expr


def vacant_if_empty(value: Column | str) -> Column:
    """'' becomes 'vacant'; NULL stays NULL."""
    v = _col(value)
    return F.when(v == "", F.lit("vacant")).otherwise(v)


def cross_key(left: Column | str, right: Column | str) -> Column:
    """left + '_' + right, NULL when either side is NULL."""
    return F.concat(_col(left), F.lit("_"), _col(right))


def _size_parts(size_text: Column | str) -> Column:
    return F.split(_col(size_text), "_", 2)


def size_width(size_text: Column | str) -> Column:
    """Integer before the first '_' of a ``width_height`` text, else NULL."""
    return F.try_element_at(_size_parts(size_text), F.lit(1)).try_cast("int")


def size_height(size_text: Column | str) -> Column:
    """Integer after the first '_', NULL when absent or not an integer."""
    return F.try_element_at(_size_parts(size_text), F.lit(2)).try_cast("int")


def size_ratio(width: Column | str, height: Column | str) -> Column:
    """width / height; NULL when either is NULL or height is 0."""
    return F.try_divide(_col(width).cast("double"), _col(height).cast("double"))
