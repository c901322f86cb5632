"""Pure-Python reference implementations of the crawl jobs, sharing no code with the Spark jobs."""

import re
from collections import defaultdict
from decimal import Decimal
from functools import cache
from html.parser import HTMLParser
from itertools import count
from urllib.parse import urldefrag, urljoin, urlsplit

from tests.support import run_duckdb_query

IMAGE_FORMATS = ("png", "jpg", "jpeg", "bmp")
IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "option": {"option"},
    "p": {"p"},
    "div": {"p"},
}


class Node:
    def __init__(self, tag="", attributes=()):
        self.tag = tag
        self.attributes = dict(attributes)
        self.content = []

    def get(self, name):
        return self.attributes.get(name)

    def texts(self):
        return [item for item in self.content if isinstance(item, str)]

    def children(self, tag=None):
        return [
            item
            for item in self.content
            if isinstance(item, Node) and tag in (None, item.tag)
        ]

    def child(self, tag, position=1):
        return nth(self.children(tag), position, Node())

    def below(self, tag=None, css_class=None, **attrs):
        matches = []
        for node in self.children():
            attrs_match = all(
                node.get(name.rstrip("_")) == value for name, value in attrs.items()
            )
            if (
                attrs_match
                and tag in (None, node.tag)
                and css_class in (None, *(node.get("class") or "").split())
            ):
                matches.append(node)
            matches += node.below(tag, css_class, **attrs)
        return matches

    def first(self, tag=None, css_class=None, **attrs):
        return nth(self.below(tag, css_class, **attrs), 1, Node())


class HtmlTreeParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.open = [Node()]
        self.feed(re.sub(r"<[^>]*$", "", (html or "").replace("\r\n", "\n")))
        self.close()

    def handle_starttag(self, tag, attributes):
        if self.open[-1].tag in IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            self.open.pop()
        self.open[-1].content.append(node := Node(tag, attributes))
        if tag not in ("br", "img", "link", "meta"):
            self.open.append(node)

    def handle_endtag(self, tag):
        indices = [index for index, node in enumerate(self.open) if node.tag == tag]
        if indices:
            del self.open[indices[-1] :]

    def handle_data(self, text):
        self.open[-1].content.append(text)

    def handle_comment(self, text):
        self.open[-1].content.append(Node("comment"))


def nth(items, position, default=None):
    return items[position - 1] if len(items) >= position else default


def target(base_url, link):
    resolved = urldefrag(urljoin(base_url, link.strip())).url
    return resolved if urlsplit(resolved).scheme else None


def resolve_links(base_url, nodes):
    return [
        target(base_url, node.get("href"))
        for node in nodes
        if node.get("href") is not None
    ]


def search_url(term, page_number):
    return f"https://search.example/?query={term.replace(' ', '_')}&page={page_number}"


def detect_image_format(url):
    return next(
        (extension for extension in IMAGE_FORMATS if f".{extension}" in url.lower()),
        None,
    )


@cache
def parsed(html):
    return HtmlTreeParser(html).open[0]


def parse_vehicle(url, page):
    title = page.first(id="vehicle-title1-app-root").child("div")
    heading = title.child("h1")
    identifiers = title.child("ul")
    condition, year = (
        nth(heading.child("span").child("span", pos).texts(), 1) for pos in (1, 2)
    )
    vin, stock_number = (nth(identifiers.child("li", pos).texts(), 2) for pos in (1, 2))
    specs = page.first(id="quick-specs1-app-root").child("dl")
    spec_values = [
        nth(specs.child("dd", pos).child("span").texts(), 1) for pos in range(1, 9)
    ]
    odometer = error = None
    if condition != "New":
        reading = (
            (spec_values.pop(0) or "").replace(" miles", "").replace(",", "").strip()
        )
        odometer, error = (
            (int(reading), None)
            if re.fullmatch("-?[0-9]+", reading)
            else (None, "bad_odometer")
        )
    model = "".join(heading.child("span", 2).texts())
    notes = "".join(page.first(id="dealernotes1-app-root").child("div").texts())
    return (
        url,
        model,
        year,
        condition,
        vin,
        stock_number,
        odometer,
        *spec_values[:7],
        notes,
        error,
    )


def parse_property_rows(url, page):
    address = nth(page.first(id="ia_address").child("h1").texts(), 1)
    items = page.below(id="PropDetailItem")
    labels, values = (
        [text for item in items for text in item.child("div", pos).texts()]
        for pos in (1, 2)
    )
    error = (
        "no_address"
        if address is None
        else "count_mismatch" if len(labels) != len(values) else None
    )
    details = {
        label.replace(":", ""): value for label, value in zip(labels, values)
    } or {None: None}
    return [
        (url, address and re.sub("[\n\t]", "", address), label, value, error)
        for label, value in details.items()
    ]


@cache
def crawl_of(data_dir):
    return ReferenceCrawl(data_dir)


class ReferenceCrawl:
    """Each public method returns the expected rows for the Spark job of the same name."""

    def __init__(self, data_dir):
        self.log = run_duckdb_query(
            data_dir, "FROM web_fetches ORDER BY fetched_at, fetch_id"
        )
        self.copies = {
            url: (ts, html, content)
            for _, url, ts, status, html, content in self.log
            if status == 200
        }
        self.lists = defaultdict(set)
        for name, line in run_duckdb_query(
            data_dir, "FROM crawl_lists WHERE line <> ''"
        ):
            self.lists[name].add(line)
        self.pending = self.lists["known_sites"] - self.lists["done_sites"]

    def _page(self, url):
        return parsed(self.copies[url][1] if url in self.copies else None)

    def _content(self, url):
        return self.copies[url][2] if url in self.copies else None

    def _usable(self, url):
        return url in self.copies and self._allowed(url)

    def _allowed(self, url):
        host = f".{urlsplit(url or '').hostname}"
        return any(
            host.endswith(f".{domain.lower()}")
            for domain in self.lists["allowed_domains"]
        )

    def extract_links(self):
        link_attrs = {"a": "href", "img": "src", "option": "value"}
        for url in self.copies:
            values = [
                (node.tag, node.get(link_attrs.get(node.tag)))
                for node in self._page(url).below()
            ]
            for pos, (tag, value) in enumerate(
                (pair for pair in values if pair[1] is not None), start=1
            ):
                yield url, pos, tag, value, target(url, value)

    def resume_extraction(self):
        for fetch_id, url, _, status, html, _ in self.log:
            for pos, link in enumerate(
                resolve_links(url, parsed(html).below("a")) if status == 200 else [],
                start=1,
            ):
                yield fetch_id, pos, url, link

    def search_hits(self):
        for term in self.lists["search_terms"]:
            for page_number in range(1, 100):
                page = self._page(search_url(term, page_number))
                hrefs = [
                    link.get("href").strip() for link in page.below("a", "result-link")
                ]
                root_urls = [
                    href
                    for href in hrefs
                    if re.fullmatch(r"https://[^/]+\.wiki\.example/", href)
                ]
                hits = [
                    url
                    for url in root_urls
                    if not re.search("www|community-search|anime-database", url)
                ]
                if not hits:
                    break
                yield from ((term, page_number, hit) for hit in set(hits))

    def site_discovery(self):
        known_sites = self.lists["known_sites"]
        return [
            (url, url not in known_sites)
            for url in known_sites | {hit for _, _, hit in self.search_hits()}
        ]

    def fetch_queue(self):
        last_pages = dict.fromkeys(self.lists["search_terms"], 0) | {
            term: page for term, page, _ in self.search_hits()
        }
        seeds = [
            search_url(term, page + 1) for term, page in last_pages.items() if page < 99
        ]
        seeds += [
            url for site in self.lists["known_sites"] for url in self._indexes(site)
        ]
        seeds += [
            url
            for kind in ("sprite", "vehicle", "property")
            for url in self.lists[f"{kind}_starts"]
        ]
        statuses_by_url = {url: [] for url in seeds}
        for _, url, _, status, _, _ in self.log:
            statuses_by_url.setdefault(url, []).append(status)
        for url, statuses in statuses_by_url.items():
            last_status = statuses[-1] if statuses else None
            if 200 not in statuses and last_status in (
                None,
                408,
                429,
                500,
                502,
                503,
                504,
            ):
                yield url, len(statuses), last_status

    def _indexes(self, site):
        return [
            f"{site}index.php?title=Special%3ACategories&from={topic}"
            for topic in ("character", "gallery")
        ]

    def _starts(self, site):
        seeds = []
        for url in self._indexes(site):
            links = nth(
                [node for node in self._page(url).below("ul") if not node.get("class")],
                1,
                Node(),
            ).below("a")
            matches = [
                link
                for link in links
                if re.search("/wiki/Category:.*(Character|Gallery)", link.get("href"))
            ]
            seeds += resolve_links(url, matches)
        return list(dict.fromkeys(seeds))

    @cache
    def _members(self, url):
        links = (
            self._page(url).first("div", "category-page__members").below("a")
            if "Category:" in url
            else []
        )
        links = [
            link
            for link in links
            if "category-page__member-" in (link.get("class") or "")
        ]
        members = set(
            resolve_links(url, [link for link in links if "/wiki/" in link.get("href")])
        )
        categories = {member for member in members if "Category:" in member}
        return categories, {
            member for member in members - categories if "File:" not in member
        }

    def _reach(self, seeds):
        visited, page_depths, frontier = set(), {}, set(seeds)
        for depth in count(1):
            if not frontier:
                return visited, page_depths
            visited |= frontier
            page_depths = {
                page: depth for url in frontier for page in self._members(url)[1]
            } | page_depths
            frontier = {
                member for url in frontier for member in self._members(url)[0]
            } - visited

    def category_links(self):
        sites = self.lists["known_sites"]
        return [
            (site, url, seq)
            for site in sites
            for seq, url in enumerate(self._starts(site), start=1)
        ]

    def category_members(self):
        for url in self.copies:
            for kind, members in zip(("category", "content"), self._members(url)):
                yield from ((url, member, kind) for member in members)

    def category_closure(self):
        for site in self.lists["known_sites"]:
            yield from (
                (site, page, depth)
                for page, depth in self._reach(self._starts(site))[1].items()
            )

    def category_page_counts(self):
        for url in self.copies:
            categories, pages = self._members(url)
            if categories or pages:
                yield url, len(pages), len(self._reach([url])[1]), url in self._reach(
                    categories
                )[0]

    @cache
    def _article(self, url):
        page = self._page(url)
        blocks = page.below("div", id="WikiaArticle") + page.below(
            "div", "WikiaArticle"
        )
        if not page.below("h1", "page-header__title"):
            return "untitled" if url in self.copies else "missing", []
        if not blocks:
            return "blockless", []
        sources = [
            image.get("src")
            for image in blocks[0].below("img")
            if detect_image_format(image.get("src") or "")
        ]
        urls = [re.sub(r"latest/.*\?cb", "latest/?cb", source) for source in sources]
        return None, [
            (url, pos, image, detect_image_format(image))
            for pos, image in enumerate(urls, start=1)
        ]

    def _downloaded(self, pages):
        images = (image for page in pages for image in self._article(page)[1])
        return sorted(
            image
            for image in images
            if image[3] and self._content(image[2]) is not None
        )

    def article_images(self):
        return [image for url in self.copies for image in self._article(url)[1]]

    def unique_asset_names(self):
        used_paths = set(self.lists["stored_files"])
        for page, pos, url, extension in self._downloaded(self.copies):
            site, stem = (
                urlsplit(page).hostname.split(".")[0],
                f"{self.copies[url][0]:%Y%m%d-%H%M%S}",
            )
            candidates = (
                f"{stem}_({suffix}).{extension}".replace("_(0)", "")
                for suffix in count()
            )
            name = next(
                name for name in candidates if f"{site}/{name}" not in used_paths
            )
            used_paths.add(f"{site}/{name}")
            yield page, pos, site, name

    def wiki_image_manifest(self):
        """Yield manifest rows without the `name` column, since any unused file name is valid."""
        for site in self.pending:
            for image in self._downloaded(self._reach(self._starts(site))[1]):
                yield site, site[len("https://") : -len(".wiki.example/")], *image, len(
                    self._content(image[2])
                )

    def wiki_search_and_harvest(self):
        for site, is_new in self.site_discovery():
            was_done = site in self.lists["done_sites"]
            images = (
                [] if was_done else self._downloaded(self._reach(self._starts(site))[1])
            )
            total_bytes = sum(len(self._content(image[2])) for image in images)
            yield site, is_new, was_done, len({image[0] for image in images}), len(
                images
            ), total_bytes

    def wiki_site_report(self):
        for site in self.lists["known_sites"]:
            articles = [
                self._article(page) for page in self._reach(self._starts(site))[1]
            ]
            error_counts = map(
                [error for error, _ in articles].count,
                ("missing", "untitled", "blockless"),
            )
            urls = [image[2] for _, images in articles for image in images]
            yield site, site not in self.pending, len(articles), *error_counts, len(
                urls
            ), len(set(urls))

    def refetch_queue(self):
        missing = set()
        for site in self.pending:
            categories, pages = self._reach(self._starts(site))
            images = [image[2] for page in pages for image in self._article(page)[1]]
            urls_by_kind = {
                "index": self._indexes(site),
                "category": categories,
                "content": pages,
                "image": images,
            }
            missing |= {
                (kind, url)
                for kind, urls in urls_by_kind.items()
                for url in urls
                if url not in self.copies
            }
        for kind, url in missing:
            statuses = [fetch[3] for fetch in self.log if fetch[1] == url]
            yield kind, url, len(statuses), statuses[-1] if statuses else None

    def _index_links(self):
        for seed in self.lists["sprite_starts"]:
            values = (
                option.get("value") or "" for option in self._page(seed).below("option")
            )
            yield from (
                target(seed, value)
                for value in values
                if re.search(r"/dex-bw/[0-9]+\.shtml", value)
            )

    def primary_images(self):
        fetch_ids = {fetch[1]: fetch[0] for fetch in self.log if fetch[3] == 200}
        for page in sorted(set(self._index_links())):
            sources = (
                image.get("src") or "" for image in self._page(page).below("img")
            )
            match = next(
                filter(
                    None,
                    (
                        re.search(r"/blackwhite/sprite/([0-9]+\.png)", src)
                        for src in sources
                    ),
                ),
                None,
            )
            if match and self._content(url := target(page, match.string)) is not None:
                yield urlsplit(page).hostname, match[1], page, url, fetch_ids[url]

    def index_image_manifest(self):
        manifest = {}
        for site, name, page, url, _ in self.primary_images():
            if f"{site}/{name}" not in self.lists["stored_files"]:
                manifest.setdefault(
                    (site, name), (site, name, page, url, len(self._content(url)))
                )
        return manifest.values()

    @cache
    def _roles(self, url):
        page = self._page(url)
        lists = page.below("ul", class_="inventoryList data full list-unstyled")
        cards = [
            div
            for div in page.first("div", id="ia_contents").children("div")
            if div.get("class") == "viewgrid"
        ]
        return {
            "vehicle_detail": [
                link
                for node in lists
                for link in resolve_links(url, node.below("a", class_="url"))[:1]
            ],
            "vehicle_next": resolve_links(url, page.below("a", rel="next"))[:1],
            "property_menu": resolve_links(
                url, page.first(id="menu2").child("ul").child("li", 4).children("a")
            )[:1],
            "property_detail": [
                link
                for card in cards
                for link in resolve_links(url, card.below("a"))[:1]
            ],
            "property_next": resolve_links(url, page.below(id="ia_btn_next"))[:1],
        }

    def listing_links(self):
        for url in self.copies:
            for role, links in self._roles(url).items():
                yield from (
                    (url, role, pos, link) for pos, link in enumerate(links, start=1)
                )

    def follow_pagination(self):
        for kind in ("vehicle", "property"):
            for seed in self.lists[f"{kind}_starts"]:
                chain = []
                url = (
                    seed
                    if kind == "vehicle"
                    else nth(self._roles(seed)["property_menu"], 1)
                )
                while self._usable(url) and url not in chain:
                    yield kind, seed, url, len(chain)
                    chain.append(url)
                    url = nth(self._roles(url)[f"{kind}_next"], 1)

    def listing_crawl_report(self):
        last_status = {fetch[1]: fetch[3] for fetch in self.log}
        chains = defaultdict(list)
        for kind, seed, url, _ in self.follow_pagination():
            chains[kind, seed].append(url)
        for kind, marker_id in {
            "vehicle": "vehicle-title1-app-root",
            "property": "ia_address",
        }.items():
            for seed in self.lists[f"{kind}_starts"]:
                chain, start_url = chains[kind, seed], nth(
                    self._roles(seed)["property_menu"], 1
                )
                stop_url = (
                    nth(self._roles(chain[-1])[f"{kind}_next"], 1)
                    if chain
                    else seed if kind == "vehicle" else start_url
                )
                reasons = {
                    "no_link": stop_url is None,
                    "off_site": not self._allowed(stop_url),
                    "loop": stop_url in chain,
                }
                reason = next(
                    (name for name, applies in reasons.items() if applies), "missing"
                )
                if kind == "property" and seed not in self.copies:
                    stop_url, reason = seed, "missing"
                urls = {
                    url
                    for page in chain
                    for url in self._roles(page)[f"{kind}_detail"]
                    if self._allowed(url)
                }
                urls = {
                    url for url in urls if kind == "vehicle" or "marketeval" not in url
                }
                statuses = [last_status.get(url) for url in urls - self.copies.keys()]
                blank_count = sum(
                    not self._page(url).below(id=marker_id)
                    for url in urls & self.copies.keys()
                )
                yield kind, seed, len(chain), stop_url, reason, len(urls), len(
                    statuses
                ), statuses.count(504), blank_count

    def _details(self, kind):
        pages = {row[2] for row in self.follow_pagination() if row[0] == kind}
        return {
            url
            for page in pages
            for url in self._roles(page)[f"{kind}_detail"]
            if self._usable(url)
        }

    def vehicle_inventory(self):
        return [parse_vehicle(url, self._page(url)) for url in self._details("vehicle")]

    def vehicle_records(self):
        pages = {url: self._page(url) for url in self.copies}
        return [
            parse_vehicle(url, page)
            for url, page in pages.items()
            if page.below(id="vehicle-title1-app-root")
        ]

    def vehicle_stock_summary(self):
        groups = defaultdict(list)
        for record in self.vehicle_inventory():
            groups[record[1:4]].append(record)
        for key, records in groups.items():
            vins = {row[4] for row in records} - {None}
            hosts = {urlsplit(row[0]).hostname for row in records}
            miles = [row[6] for row in records if row[6] is not None]
            mileage_stats = (
                (min(miles), max(miles), sum(miles) / len(miles))
                if miles
                else (None, None, None)
            )
            yield *key, len(records), len(vins), len(hosts), *mileage_stats

    def vehicle_table_upsert(self):
        table, first_seen = {}, {}
        for _, url, fetched_at, status, html, _ in self.log:
            record = parse_vehicle(url, parsed(html))
            if status == 200 and (vin := record[4]) is not None:
                table[vin] = (
                    vin,
                    *record[:4],
                    record[6],
                    first_seen.setdefault(vin, fetched_at),
                    fetched_at,
                )
        return table.values()

    def property_inventory(self):
        urls = (url for url in self._details("property") if "marketeval" not in url)
        return [
            row for url in urls for row in parse_property_rows(url, self._page(url))
        ]

    def property_records(self):
        urls = (
            url
            for url in self.copies
            if "marketeval" not in url and self._page(url).below(id="ia_address")
        )
        return [
            row for url in urls for row in parse_property_rows(url, self._page(url))
        ]

    def property_changes(self):
        snapshots = {}
        for fetch_id, url, fetched_at, status, html, _ in self.log:
            rows = (
                parse_property_rows(url, parsed(html))
                if status == 200 and "marketeval" not in url
                else []
            )
            if new := {
                label: value
                for _, _, label, value, error in rows
                if label is not None and not error
            }:
                old, snapshots[url] = snapshots.get(url, new), new
                for label in (
                    label for label in old | new if old.get(label) != new.get(label)
                ):
                    change_type = (
                        "added"
                        if label not in old
                        else "removed" if label not in new else "changed"
                    )
                    yield fetch_id, url, fetched_at, label, change_type, old.get(
                        label
                    ), new.get(label)

    def property_detail_table(self):
        properties = defaultdict(dict)
        for url, address, label, value, error in self.property_records():
            properties[url, address, error][label] = value
        for (url, address, error), details in properties.items():
            numeric_values = []
            for label in (
                "Price",
                "Bedrooms",
                "Bathrooms",
                "Square Feet",
                "Year Built",
            ):
                text = re.sub("[$, ]", "", details.get(label, ""))
                pattern = (
                    r"-?[0-9]+(\.[0-9][0-9]?)?" if label == "Bathrooms" else "-?[0-9]+"
                )
                numeric_values.append(
                    Decimal(text) if re.fullmatch(pattern, text) else None
                )
            yield url, address, *numeric_values, details.get("Type"), error
