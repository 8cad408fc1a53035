"""Plain-Python versions of the run jobs, row by row, for comparison with the Spark jobs."""

import csv
import hashlib
import io
import os
from urllib.parse import urljoin

import pyarrow.parquet as pq

from shelfline.functions import markup

ORIGIN = "https://shop.example.com"
BASE = ["title", "price", "rating", "brand", "color"]


def rows(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def status(html):
    if html is None:
        return "missing"
    low = html.lower()
    if "error/500_503.png" in low or "sorry! something went wrong" in low:
        return "error"
    return "suspect" if "we're sorry" in low else "ok"


def canon(href):
    return urljoin(ORIGIN, href.split("/ref")[0])


def fields(html):
    r = markup.read_product(html)
    title = r["title_raw"] if r["title_raw"] is not None else "N/A"
    price = None
    if r["price_whole"] is not None and r["price_symbol"] is not None:
        price = f"{r['price_whole']}{r['price_fraction'] or ''} {r['price_symbol']}"
    tokens = (r["rating_raw"] or "").split()
    rating = tokens[0] if tokens else "N/A"
    brand = "N/A"
    if r["brand_raw"] is not None:
        brand = r["brand_raw"].replace("Visit the", "").replace("Store", "").replace("Brand:", "").strip()
    color = r["color_raw"] if r["color_raw"] is not None else "N/A"
    facts = {}
    for p in r["fact_pairs"]:
        facts[p["label"].rstrip(":").lower().replace(" ", "_").replace("-", "_")] = p["value"]
    rec = {"title": title, "price": price, "rating": rating, "brand": brand, "color": color}
    for k in BASE:
        if k in facts:
            rec[k] = facts.pop(k)
    rec["facts"] = facts
    rec["about_text"] = "\n".join(b for b in (r["bullets"] or []) if b)
    img = None
    if r["has_image_el"]:
        img = r["image_hires"] or r["image_src"] or None
        if not img and r["image_dynamic"]:
            import json

            try:
                obj = json.loads(r["image_dynamic"])
                img = next(iter(obj)) if isinstance(obj, dict) and obj else None
            except ValueError:
                img = None
    rec["image_url"] = img
    return rec


class Catalog:
    def __init__(self, root):
        self.listing = list({r["snapshot_id"]: r for r in rows(root, "listing_pages")}.values())
        self.products = list({r["snapshot_id"]: r for r in rows(root, "product_pages")}.values())
        self.seen = set()
        for f in rows(root, "bronze_files"):
            cat = f["file_name"].rsplit("/", 1)[-1][: -len("_bronze.csv")]
            recs = [r for r in csv.reader(io.StringIO(f["content"], newline="")) if r]
            for rec in recs[1:]:
                if rec[0]:
                    self.seen.add((cat, rec[0]))
        self.first_usable = {}
        for p in self.products:
            if status(p["html"]) in ("ok", "suspect") and markup.read_product(p["html"])["title_raw"] is not None:
                key = (p["fetched_at"], p["snapshot_id"])
                if p["url"] not in self.first_usable or key < self.first_usable[p["url"]][0]:
                    self.first_usable[p["url"]] = (key, p)
        starts = {}
        for r in self.listing:
            starts[r["run_id"]] = min(starts.get(r["run_id"], r["fetched_at"]), r["fetched_at"])
        self.runs = sorted(starts, key=lambda run: (starts[run], run))

    def candidates(self, run, seen):
        """Per category, the first successful new links of one run in listing order."""
        kept = {}
        for r in self.listing:
            if r["run_id"] != run:
                continue
            k = (r["category"], r["page_no"])
            if k not in kept or (r["fetched_at"], -r["snapshot_id"]) > (kept[k]["fetched_at"], -kept[k]["snapshot_id"]):
                kept[k] = r
        out = {}
        for cat in sorted({c for c, _ in kept}):
            pages = sorted((p for (c, _), p in kept.items() if c == cat), key=lambda p: p["page_no"])
            found, done = [], set()
            for p in pages:
                read = markup.read_listing(p["html"]) if p["html"] is not None else {"hrefs": [], "has_next": False}
                if not read["hrefs"]:
                    break
                for pos, h in enumerate(read["hrefs"], 1):
                    if not h or "/dp/" not in h:
                        continue
                    u = canon(h)
                    pid = hashlib.md5(u.encode()).hexdigest()
                    if (cat, pid) in seen or (cat, pid) in done or u not in self.first_usable:
                        continue
                    done.add((cat, pid))
                    found.append((pid, u))
                if not read["has_next"]:
                    break
            out[cat] = found
        return out

    def replay(self, cap):
        seen = set(self.seen)
        saved = []
        for seq, run in enumerate(self.runs, 1):
            for cat, found in self.candidates(run, seen).items():
                for n, (pid, u) in enumerate(found[: max(cap, 0)], 1):
                    rec = fields(self.first_usable[u][1]["html"])
                    saved.append(dict(rec, category=cat, id=pid, url=u, run_id=run, save_no=n, run_seq=seq))
            seen |= {(r["category"], r["id"]) for r in saved}
        return saved


def kept_pages(catalog):
    kept = {}
    for r in catalog.listing:
        k = (r["run_id"], r["category"], r["page_no"])
        if k not in kept or (r["fetched_at"], -r["snapshot_id"]) > (kept[k]["fetched_at"], -kept[k]["snapshot_id"]):
            kept[k] = r
    return kept


def cutoff(catalog):
    """(run, category, page_no) -> (hrefs, has_next, used)."""
    out = {}
    kept = kept_pages(catalog)
    groups = sorted({(k[0], k[1]) for k in kept})
    for run, cat in groups:
        ok_so_far = True
        for k in sorted((k for k in kept if k[:2] == (run, cat)), key=lambda k: k[2]):
            html = kept[k]["html"]
            read = markup.read_listing(html) if html is not None else {"hrefs": [], "has_next": False}
            used = bool(read["hrefs"]) and ok_so_far
            out[k] = (read["hrefs"], read["has_next"], used)
            ok_so_far = ok_so_far and bool(read["hrefs"]) and read["has_next"]
    return out


def listing_depth(catalog):
    cut = cutoff(catalog)
    res = {}
    for run, cat in sorted({k[:2] for k in cut}):
        pages = sorted((k[2], v) for k, v in cut.items() if k[:2] == (run, cat))
        used = [p for p, v in pages if v[2]]
        first_unused = next((i for i, (p, v) in enumerate(pages) if not v[2]), None)
        if first_unused is None:
            reason = "no_next" if not pages[-1][1][1] else "captures_end"
        elif first_unused > 0 and not pages[first_unused - 1][1][1]:
            reason = "no_next"
        else:
            reason = "no_anchors"
        res[(run, cat)] = (len(pages), len(used), max(used) if used else None, reason)
    return res


def link_funnel(catalog, cap=20):
    cut = cutoff(catalog)
    captured = {p["url"] for p in catalog.products}
    res = {}
    for run, cat in sorted({k[:2] for k in cut}):
        anchors = product_links = 0
        ids, new_ids, cap_ids = set(), set(), set()
        for k in sorted(k for k in cut if k[:2] == (run, cat)):
            hrefs, _, used = cut[k]
            if not used:
                continue
            anchors += len(hrefs)
            for h in hrefs:
                if h and "/dp/" in h:
                    product_links += 1
                    u = canon(h)
                    pid = hashlib.md5(u.encode()).hexdigest()
                    ids.add(pid)
                    if (cat, pid) not in catalog.seen:
                        new_ids.add(pid)
                        if u in captured:
                            cap_ids.add(pid)
        usable = len(catalog.candidates(run, catalog.seen).get(cat, []))
        res[(run, cat)] = (anchors, product_links, len(ids), len(new_ids), len(cap_ids), usable, min(usable, cap))
    return res
