"""Synthetic fetch log covering crawl edge cases, including malformed HTML. All sites are fictional."""

from datetime import datetime

FETCHED_AT = datetime(2024, 12, 10, 12, 0, 0, 900_000)
EARLIER = datetime(2024, 12, 1)
LATER = datetime(2024, 12, 20)

ONE, TWO, EMPTY, DONE = (
    f"https://{name}.wiki.example/" for name in ("one", "two", "empty", "done")
)
CATEGORY_INDEX_PATH = "index.php?title=Special%3ACategories&from="
CDN_URL = "https://cdn.media.example"
SEARCH_URL = "https://search.example/?query="
SPRITES = "https://Dex.sprites.example:8443"
CARS = "https://www.a.motors.example"
HOMES = "https://a.homes.example"
SHOP_LIST_URL = "//shop.a.motors.example/l"


def index(*hrefs):
    items = "".join(f'<li><a href="{href}">x</a>' for href in hrefs)
    return f'<ul class="nav"><li><a href="/wiki/Category:Nav_Characters"></a></ul><ul class="">{items}</ul>'


def make_category_page(*hrefs):
    links = "".join(
        f'<a class="category-page__member-link" href="{href}">x</a>' for href in hrefs
    )
    return f'<div class="wide\tcategory-page__members">{links}<a href="/wiki/Help">x</a></div>'


def make_article_page(*image_urls, block='id="WikiaArticle"'):
    images = "".join(f'<img src="{image_url}">' for image_url in image_urls)
    return f'<h1 class="page-header__title">T</h1><div {block}><p>{images}<img></div><img src="{CDN_URL}/ad.png">'


def make_search_results_page(*hrefs):
    return "".join(f'<a class="hit result-link" href="{href}">x</a>' for href in hrefs)


def make_vehicle_list_page(*hrefs, following=None):
    links = "".join(
        f'<li><a class="url photo" href="/p">p</a><a class="url" href="{href}">d</a>'
        for href in hrefs
    )
    pagination = (
        f'<a rel="next">no link</a><a rel="next" href="{following}">n</a>'
        if following
        else ""
    )
    return f'<link rel="next" href="/feed"><ul class="inventoryList data full list-unstyled">{links}</ul>{pagination}'


def make_vehicle_page(condition, vin, *spec_values):
    specs = "".join(f"<dt>Spec<dd><span>{value}</span>" for value in spec_values)
    return (
        f'<div id="vehicle-title1-app-root"><div><h1><span><span>{condition}</span> <span>2020</span></span>'
        f"<span>Road<!-- --> <sup>*</sup>Runner</span></h1><ul><li>VIN: <!-- -->{vin}<li>Stock: 7</ul></div></div>"
        f'<div id="quick-specs1-app-root"><dl>{specs}</dl></div>'
        '<div id="dealernotes1-app-root"><div>Clean&nbsp;<b>bold</b> &lt;3<br>car</div></div>'
    )


def make_property_list_page(*hrefs, following=None):
    cards = "".join(
        f'<div class="viewgrid"><a name="x"></a><p><a href="{href}">d</a></div>'
        for href in hrefs
    )
    pagination = (
        f'<span id="ia_btn_next"></span><span id="ia_btn_next" href="{following}"></span>'
        if following
        else ""
    )
    return (
        f'<div id="ia_contents"><div class="viewgrid"></div>{cards}</div>{pagination}'
    )


def make_property_page(address, *details):
    cells = "".join(
        f'<div id="PropDetailItem"><div>{label}</div><div>{value}</div></div>'
        for label, value in details
    )
    return f'<div id="ia_address"><h1>{address}</h1></div>{cells}'


def make_menu(href):
    submenu = "<ul>" + '<li><a href="/team">t</a>' * 4 + "</ul>"
    return f'<div id="menu2"><ul><li>1<li>2{submenu}<li>3<li><a href="{href}">Listings</a></ul></div>'


def make_fetch(url, html=None, content=None, status=200, at=FETCHED_AT):
    return (url, at, status, html, content)


_FETCH_LOG = [
    make_fetch(
        f"{SEARCH_URL}a_b&page=1",
        make_search_results_page(
            " https://new.wiki.example/ ", ONE, "https://mywww.wiki.example/"
        ),
    ),
    make_fetch(
        f"{SEARCH_URL}a_b&page=2",
        make_search_results_page(
            "https://deep.wiki.example/wiki/Main", "https://bare.wiki.example"
        ),
    ),
    make_fetch(
        f"{SEARCH_URL}a_b&page=3",
        make_search_results_page("https://after-empty.wiki.example/"),
    ),
    make_fetch(
        f"{SEARCH_URL}gap&page=2",
        make_search_results_page("https://after-gap.wiki.example/"),
    ),
    make_fetch(
        f"{ONE}{CATEGORY_INDEX_PATH}character",
        index(
            "/wiki/Category:Characters#top", "/wiki/Category:Stubs", "/wiki/Character"
        ),
    ),
    make_fetch(
        f"{ONE}{CATEGORY_INDEX_PATH}gallery",
        index("/wiki/Category:Lost_Gallery", "../wiki/Category:Characters"),
    ),
    make_fetch(f"{TWO}{CATEGORY_INDEX_PATH}gallery", index("/wiki/Category:Gallery")),
    make_fetch(f"{TWO}{CATEGORY_INDEX_PATH}character", "busy", status=500),
    make_fetch(f"{TWO}{CATEGORY_INDEX_PATH}character", status=None, at=LATER),
    make_fetch(
        f"{DONE}{CATEGORY_INDEX_PATH}gallery", index(f"{TWO}wiki/Category:Gallery")
    ),
    make_fetch(
        f"{ONE}wiki/Category:Characters",
        make_category_page("/wiki/Category:File:B", "/wiki/Hero", "/wiki/File:X.png"),
    ),
    make_fetch(
        f"{ONE}wiki/Category:File:B",
        make_category_page(
            "/wiki/Category:C", "/wiki/Category:Characters", "/wiki/Hero"
        ),
    ),
    make_fetch(
        f"{ONE}wiki/Category:C",
        make_category_page(
            "/wiki/Category:C", "/wiki/Untitled", "/wiki/Blockless", "/wiki/Gone"
        ),
    ),
    make_fetch(
        f"{ONE}wiki/Category:C", make_category_page("/wiki/Outdated"), at=EARLIER
    ),
    make_fetch(f"{ONE}wiki/Category:Plain", "<p>No members"),
    make_fetch(
        f"{TWO}wiki/Category:Gallery",
        make_category_page(
            "//one.wiki.example/wiki/Category:File:B", "/wiki/A_&amp;_B"
        ),
    ),
    make_fetch(
        f"{ONE}wiki/Hero",
        make_article_page(
            *[f"{CDN_URL}/a.png"] * 3,
            f"{CDN_URL}/b.JPG/latest/scale/9?cb=1",
            f"{CDN_URL}/lost.bmp",
        ),
    ),
    make_fetch(f"{ONE}wiki/Hero", "gone", status=404, at=LATER),
    make_fetch(
        f"{ONE}wiki/Untitled",
        '<h1 class="page-header__title-x"></h1><div id="WikiaArticle"><img src=a.png></div>',
    ),
    make_fetch(
        f"{ONE}wiki/Blockless",
        make_article_page(f"{CDN_URL}/a.png", block='id="other"'),
    ),
    make_fetch(
        f"{TWO}wiki/A_&_B",
        make_article_page(
            "x.gif",
            f"{CDN_URL}/latest/c.png?cb=2",
            f"{CDN_URL}/empty.png",
            f"{CDN_URL}/a.png",
            block='class="WikiaArticle"',
        ),
    ),
    make_fetch(f"{CDN_URL}/a.png", content=b"old", at=EARLIER),
    make_fetch(f"{CDN_URL}/a.png", content=b"same instant"),
    make_fetch(f"{CDN_URL}/a.png", content=b"\x00\xff"),
    make_fetch(f"{CDN_URL}/b.JPG/latest/?cb=1", content=b""),
    make_fetch(f"{CDN_URL}/empty.png", content=b"old", at=EARLIER),
    make_fetch(f"{CDN_URL}/empty.png"),
    make_fetch(f"{CDN_URL}/lost.bmp", status=504),
    make_fetch(
        f"{SPRITES}/",
        "<select>"
        + "".join(
            f"<option value=/dex-bw/{n}.shtml>n" for n in (1, 2, 3, 4, 5, 6, "x")
        ),
    ),
    make_fetch(
        f"{SPRITES}/dex-bw/1.shtml",
        '<img src="/a/blackwhite/sprite/1000.png"><option value="/dex-bw/9.shtml">',
    ),
    make_fetch(
        f"{SPRITES}/dex-bw/2.shtml",
        '<img src="/shiny/2.png"><IMG SRC="&#47;blackwhite/sprite/1000.png">',
    ),
    make_fetch(
        f"{SPRITES}/dex-bw/3.shtml",
        '<img src="/blackwhite/sprite/1000.png"><img src="/blackwhite/sprite/9.png">',
    ),
    make_fetch(f"{SPRITES}/dex-bw/4.shtml", '<img src="/blackwhite/sprite/004.png">'),
    make_fetch(f"{SPRITES}/dex-bw/5.shtml"),
    make_fetch(f"{SPRITES}/dex-bw/9.shtml", '<img src="/blackwhite/sprite/9.png">'),
    make_fetch(f"{SPRITES}/a/blackwhite/sprite/1000.png"),
    *(
        make_fetch(f"{SPRITES}/blackwhite/sprite/{n}.png", content=b"sprite")
        for n in ("1000", "004", "9")
    ),
    make_fetch(
        f"{CARS}/used",
        make_vehicle_list_page("/1#photos", "/second", following="?page=2"),
    ),
    make_fetch(
        f"{CARS}/used?page=2",
        make_vehicle_list_page("/sold")
        + make_vehicle_list_page()
        + make_vehicle_list_page("/2", following=SHOP_LIST_URL),
    ),
    make_fetch(
        f"https:{SHOP_LIST_URL}",
        make_vehicle_list_page("/missing")
        + make_vehicle_list_page(f"{CARS}/1", following=f"{CARS}/used"),
    ),
    make_fetch(
        f"{CARS}/new",
        make_vehicle_list_page(
            "//nota.motors.example/3", following="//nota.motors.example/l"
        ),
    ),
    make_fetch(
        "https://nota.motors.example/l", make_vehicle_list_page(f"{CARS}/second")
    ),
    make_fetch(
        "https://nota.motors.example/3", make_vehicle_page("new", "V3", "call us")
    ),
    make_fetch(f"{CARS}/1", make_vehicle_page("Used", "V1", "9 miles"), at=EARLIER),
    make_fetch(
        f"{CARS}/1",
        make_vehicle_page("Used", "V1", "\n12,345 miles ", "30 MPG", "", "Grey"),
    ),
    make_fetch(
        f"{CARS}/2",
        make_vehicle_page("New", "V1", *"abcdefgh").replace(
            "title1-app", "title1&#x2D;app"
        ),
        at=LATER,
    ),
    make_fetch(f"{CARS}/second", make_vehicle_page("", "", "1 mile")[:-30]),
    make_fetch(f"{CARS}/sold", "<p>Sold", at=LATER),
    make_fetch(f"{CARS}/sold", make_vehicle_page("Used", "V4", "5 miles"), at=EARLIER),
    make_fetch("https://me:x@signin.example/account", make_menu(f"{HOMES}/list")),
    make_fetch("https://signin.example/own", make_property_page("Not allowed")),
    make_fetch(
        f"{HOMES}/list",
        make_property_list_page(
            "/1",
            "/marketeval/1",
            "/2?MarketEval",
            "//signin.example/own",
            following="l2",
        ),
    ),
    make_fetch(
        f"{HOMES}/l2",
        make_property_list_page("/3", "/4", "/1", "/gone", following="l3"),
    ),
    make_fetch(
        f"{HOMES}/1",
        make_property_page("1 Way", ("Price:", "$2,000"), ("Pool:", "Yes")),
    ),
    make_fetch(
        f"{HOMES}/1",
        make_property_page(
            "\r\n\t1 Way, Town <small>Map</small>x",
            ("Price:", "$1, 000"),
            ("Bathrooms:", "2.5"),
        ),
    ),
    make_fetch(
        f"{HOMES}/2?MarketEval",
        make_property_page("2 Way", ("a:", "1"), ("b:", "2"), ("a", ""), ("Type", "3")),
    ),
    make_fetch(f"{HOMES}/3", make_property_page("", ("Square<br> Feet", "9"))),
    make_fetch(f"{HOMES}/4"),
    make_fetch(f"{HOMES}/marketeval/1", make_property_page("Valuation")),
    make_fetch(
        "not a url",
        '<a href="x">a</a><a href=" mailto:a@b.example">b</a><script>"<a href=s>"</script><a href="cu',
    ),
]
FETCHES = [(fetch_id, *row) for fetch_id, row in enumerate(_FETCH_LOG, start=1)]

_LISTS = {
    "search_terms": ["a b", "a b", "gap", ""],
    "known_sites": [ONE, ONE, TWO, EMPTY, DONE, ""],
    "done_sites": [DONE, ONE.rstrip("/"), TWO.upper(), f" {EMPTY}"],
    "sprite_starts": [f"{SPRITES}/", f"{SPRITES}/never"],
    "vehicle_starts": [
        *(f"{CARS}/{page}" for page in ("used", "used?page=2", "new", "never")),
        "https://nota.motors.example/l",
    ],
    "property_starts": [
        "https://me:x@signin.example/account",
        f"{HOMES}/never",
        f"{HOMES}/4",
    ],
    "allowed_domains": [
        "A.Motors.Example",
        "www.a.motors.example",
        "a.homes.example",
        "a.homes.example",
        "",
    ],
    "stored_files": [
        *["one/20241210-120000.png"] * 2,
        "one/20241210-120000_(2).png",
        "one/20241210-120000_(01).png",
        "two/20241210-120000_(0).png",
        "dex.sprites.example/004.png",
    ],
}
CRAWL_LISTS = [(name, line) for name, lines in _LISTS.items() for line in lines]
