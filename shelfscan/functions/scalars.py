"""Column functions used by the catalogue jobs. All are Spark built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscan.profile import DEFAULT, Material, SiteProfile

# 'yyyy-MM-dd HH:mm', optionally with ':ss' and a fraction of up to six digits.
STAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def run_time(stamp: Column | str) -> Column:
    """Parse a run stamp to a local (time-zone free) timestamp; null when it is not a valid stamp.

    '2026-07-06 09:53', '2026-07-06 09:53:00' and '2026-07-06 09:53:00.000000' are the same run.
    """
    s = _col(stamp)
    seconds = F.when(F.length(s) > 16, F.substring(s, 18, 9)).otherwise(F.lit("0"))
    made = F.try_make_timestamp_ntz(
        *(F.substring(s, start, length).try_cast("int") for start, length in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2))),
        seconds.try_cast("decimal(8,6)"),
    )
    return F.when(s.rlike(STAMP_PATTERN), made)


def run_stamp(ts: Column | str) -> Column:
    """The run's minute as the job writes it: 'yyyy-MM-dd HH:mm'."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm")


def run_id(ts: Column | str) -> Column:
    """Partition key of a run: its minute as the number yyyyMMddHHmm."""
    return F.date_format(_col(ts), "yyyyMMddHHmm").cast("bigint")


def product_url(code: Column | str, profile: SiteProfile = DEFAULT) -> Column:
    """URL of the product page for an article code."""
    return F.concat(F.lit(profile.product_url_prefix), _col(code), F.lit(profile.product_url_suffix))


def url_article_code(url: Column | str, profile: SiteProfile = DEFAULT) -> Column:
    """The article code in a product page URL, or null for any other URL."""
    u = _col(url)
    prefix, suffix = profile.product_url_marker, profile.product_url_suffix
    start = F.instr(u, prefix)
    code = F.substring_index(F.substring_index(u, prefix, -1), suffix, 1)
    return F.when((start > 0) & u.endswith(suffix), code)


def is_listing_url(url: Column | str, profile: SiteProfile = DEFAULT) -> Column:
    return _col(url).endswith(profile.listing_url_suffix)


def is_product_url(url: Column | str, profile: SiteProfile = DEFAULT) -> Column:
    return _col(url).contains(profile.product_url_marker)


def strip_part_labels(composition: Column | str, profile: SiteProfile = DEFAULT) -> Column:
    """Remove every part label ('Shell: ' and so on) from a composition, in the profile's order."""
    c = _col(composition)
    for label in profile.part_labels:
        c = F.replace(c, F.lit(label), F.lit(""))
    return c


def style_id(code: Column | str) -> Column:
    """All but the last three characters of an article code."""
    c = _col(code)
    return F.left(c, F.greatest(F.length(c) - 3, F.lit(0)))


def color_id(code: Column | str) -> Column:
    """The last three characters of an article code."""
    return F.right(_col(code), F.lit(3))


def name_slug(name: Column | str) -> Column:
    """Spaces to '_', lower-case; null stays null."""
    return F.lower(F.translate(_col(name), " ", "_"))


def attribute_slug(value: Column | str) -> Column:
    """Spaces and '/' to '_', lower-case; null stays null."""
    return F.lower(F.translate(_col(value), " /", "__"))


def parse_price(token: Column | str) -> Column:
    """A price token with every '$' removed, read as a number; null when that fails."""
    return F.replace(_col(token), F.lit("$"), F.lit("")).try_cast("double")


def headline_name(text: Column | str, profile: SiteProfile = DEFAULT) -> Column:
    """Short product name: first match of the name pattern in the headline text, else null."""
    return F.regexp_substr(_col(text), F.lit(profile.name_pattern))


def price_token(text: Column | str, profile: SiteProfile = DEFAULT) -> Column:
    """First price-like token of the price text, else null."""
    return F.regexp_substr(_col(text), F.lit(profile.price_pattern))


def size_number(size: Column | str, profile: SiteProfile = DEFAULT) -> Column:
    """The three digits directly before the first 'cm' match ('1189cm' gives '189'), else null."""
    return F.left(F.regexp_substr(_col(size), F.lit(profile.size_number_pattern)), F.lit(3))


def size_model(size: Column | str, profile: SiteProfile = DEFAULT) -> Column:
    """The first digits/digits in the size text, else null."""
    return F.regexp_substr(_col(size), F.lit(profile.size_model_pattern))


def composition_parts(composition: Column | str) -> Column:
    """The composition split on commas, nothing trimmed."""
    return F.split(_col(composition), ",")


def material_percent(parts: Column, material: Material) -> Column:
    """First integer of the first searched slot that contains the material's name; 0 otherwise."""
    if material.slots is None:
        chosen = F.get(F.filter(parts, lambda part: part.contains(material.needle)), 0)
    else:
        chosen = F.coalesce(*(F.when(F.get(parts, slot).contains(material.needle), F.get(parts, slot)) for slot in material.slots))
    digits = F.regexp_substr(chosen, F.lit(r"\d+"))
    return F.coalesce(digits.try_cast("int"), F.lit(0))


def material_columns(composition: Column | str, profile: SiteProfile = DEFAULT) -> dict[str, Column]:
    """Tracked material percentages of one composition text, by the profile's slot rules."""
    parts = composition_parts(composition)
    return {m.column: material_percent(parts, m) for m in profile.materials}
