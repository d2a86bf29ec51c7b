"""A plain nested-loop version of the catalogue job, used to check the Spark joins.

It walks the pages the way a single-machine crawler would: for each listing of
a run, for each card, open the seed page; for each swatch, open the variant
page and read its lines. Patterns use Python's own ``re`` with the job's
original expressions, so the Spark (Java) translations are checked too.
"""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq

from shelfscan.functions.markup import select
from shelfscan.profile import DEFAULT

NAME = re.compile(r"\w+\ ?\w+\ ?\w+")
PRICE = re.compile(r"\S\d+\.?\d+")
LABELS = dict(DEFAULT.labels)
SELECTORS = DEFAULT.selectors


def run_of(stamp: str):
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M"):
        try:
            return datetime.strptime(stamp, fmt)
        except (ValueError, TypeError):
            continue
    return None


def load_pages(tables_dir: str) -> dict:
    """(run, url) -> parsed selectors, one per distinct capture."""
    t = pq.read_table(f"{tables_dir}/page_captures.parquet").to_pylist()
    seen, pages = set(), {}
    for row in t:
        if row["capture_id"] in seen:
            continue
        seen.add(row["capture_id"])
        pages[(run_of(row["scrapy_time"]), row["url"])] = select(row["html"], SELECTORS)
    return pages


def product_url(code):
    return f"{DEFAULT.product_url_prefix}{code}{DEFAULT.product_url_suffix}"


def cards(page, url=None):
    if not page["listing"] or (url is not None and not is_listing(url)):
        return []
    a = [(e[1].get("data-articlecode"), e[1].get("data-category")) for e in page["cards"]]
    b = [e[0] for e in page["names"]]
    c = [e[0] for e in page["prices"]]
    n = max(len(a), len(b), len(c))
    aligned = len(a) == len(b) == len(c)
    out = []
    for i in range(n):
        code, cat = a[i] if i < len(a) else (None, None)
        out.append((i, code, cat, b[i] if i < len(b) else None, c[i] if i < len(c) else None, aligned))
    return out


def swatches(page):
    inactive = [(e[1].get("data-articlecode"), e[1].get("data-color"), False) for e in page["swatches"]]
    active = [(e[1].get("data-articlecode"), e[1].get("data-color"), True) for e in page["swatches_active"]]
    return inactive + active


def blocks(page):
    out = []
    for text, _ in page["blocks"]:
        pieces = [p for p in text.split("\n") if p]
        out.append((pieces[0] if pieces else None, pieces[1:]))
    return out


def fields(page):
    name = token = None
    if page["headline"]:
        m = NAME.findall(page["headline"][0][0])
        name = m[0] if m else None
    if page["price_value"]:
        m = PRICE.findall(page["price_value"][0][0])
        token = m[0] if m else None
    return name, token


def price_of(token):
    if token is None:
        return None
    try:
        return float(token.replace("$", ""))
    except ValueError:
        return None


def lines(page):
    bl = blocks(page)
    n = max((len(v) for _, v in bl), default=0)
    first = {}
    for label, vals in bl:
        first.setdefault(label, vals)
    out = []
    for i in range(n):
        row = {}
        for label, column in LABELS.items():
            vals = first.get(label)
            row[column] = (vals[min(i, len(vals) - 1)] if vals else None) if vals is not None else None
        comp = row["composition"]
        if comp is not None:
            for part in DEFAULT.part_labels:
                comp = comp.replace(part, "")
        row["composition"] = comp
        out.append((i, row))
    return out


def is_product(url):
    return DEFAULT.product_url_marker in url


def is_listing(url):
    return url.endswith(DEFAULT.listing_url_suffix)


def usable(page):
    name, token = fields(page)
    labels = {label for label, _ in blocks(page)}
    return name is not None and token is not None and "Composition" in labels and "Art. No." in labels


def collect_variants(pages) -> list[tuple]:
    out = []
    for (run, url), page in pages.items():
        if not is_listing(url):
            continue
        for _, seed, _, _, _, _ in cards(page):
            if seed is None:
                continue
            seed_page = pages.get((run, product_url(seed)))
            if seed_page is None or not is_product(product_url(seed)):
                continue
            seed_swatches = swatches(seed_page)
            for variant, _, _ in seed_swatches:
                if variant is None:
                    continue
                vpage = pages.get((run, product_url(variant)))
                if vpage is None or not usable(vpage):
                    continue
                name, token = fields(vpage)
                for _, row in lines(vpage):
                    pid = row["product_id"]
                    colours = [c for code, c, _ in seed_swatches if code is not None and code == pid] or [None]
                    for colour in colours:
                        style = pid[:-3] if pid is not None else None
                        cid = pid[-3:] if pid is not None else None
                        out.append((seed, row["fit"], row["composition"], pid, row["product_safety"], row["size"],
                                    style, cid, name, token, colour, run))
    return out


def material(parts, needle, slots):
    for s in slots:
        if s < len(parts) and needle in parts[s]:
            m = re.search(r"\d+", parts[s])
            return int(m.group(0)) if m else 0
    return 0


def clean_catalog(raw: list[tuple]) -> set[tuple]:
    """raw rows (11 columns, run typed) -> distinct clean rows (14 columns)."""
    typed = []
    for fit, comp, pid, _safety, size, style, cid, name, token, colour, run in raw:
        if pid is None:
            continue
        parts = comp.split(",") if comp is not None else []
        mats = [material(parts, m.needle, m.slots) for m in DEFAULT.materials]
        size_number = size_model = None
        if size is not None:
            m = re.search(r"\d{3}cm", size)
            size_number = m.group(0)[:3] if m else None
            m = re.search(r"\d+/\d+", size)
            size_model = m.group(0) if m else None

        def slug(v, chars):
            if v is None:
                return None
            for ch in chars:
                v = v.replace(ch, "_")
            return v.lower()

        typed.append(((pid, style, cid, slug(name, " "), slug(colour, " /"), slug(fit, " /"), price_of(token),
                       size_number, size_model), mats, run))
    best = defaultdict(lambda: [0, 0, 0, 0])
    for _, mats, run in typed:
        key = (run, _[0])
        best[key] = [max(a, b) for a, b in zip(best[key], mats)]
    return {key + tuple(best[(run, key[0])]) + (run,) for key, _, run in typed}


def rejects(pages) -> set[tuple]:
    roles = defaultdict(set)
    for (run, url) in pages:
        if is_listing(url):
            roles[(run, url)].add("listing")
    for (run, url), page in list(pages.items()):
        if not is_listing(url):
            continue
        for _, seed, *_ in cards(page):
            if seed is None:
                continue
            roles[(run, product_url(seed))].add("seed")
            seed_page = pages.get((run, product_url(seed)))
            if seed_page is None:
                continue
            for variant, _, _ in swatches(seed_page):
                if variant is not None:
                    roles[(run, product_url(variant))].add("variant")
    out = set()
    for (run, url), r in roles.items():
        page = pages.get((run, url))
        reason = None
        if page is None:
            reason = "not_captured"
        elif "listing" in r and not page["listing"]:
            reason = "no_listing"
        elif "variant" in r:
            name, token = fields(page)
            labels = {label for label, _ in blocks(page)}
            if name is None:
                reason = "no_headline"
            elif token is None:
                reason = "no_price"
            elif "Composition" not in labels:
                reason = "no_composition"
            elif "Art. No." not in labels:
                reason = "no_article_code"
        if reason is None and "seed" in r and not swatches(page):
            reason = "no_swatches"
        if reason:
            out.add((run, url, reason))
    return out
