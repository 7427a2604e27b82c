"""Labelled pages from which the text extractor learns; all of them are made up.

Main text starts with a plus sign, which belongs to the label and not to the text.
"""

LONG = ("The river rose twice that spring, and each time the people of the valley carried their "
        "books and their beds to the upper floor. ")

EXAMPLES = [
    f"""<html><head><title>Floods</title></head><body><nav><ul><li><a>Home</a></li><li><a>About us
    </a></li><li><a>Archive of all years</a></li></ul></nav><article><h1>+Floods in the valley</h1>
    <p>+{LONG}</p><p>+It rained.</p><p>+<a>See the map</a></p><p>+{LONG}{LONG}</p></article>
    <footer>Copyright the valley paper. {LONG}</footer></body></html>""",
    f"""<body><header>The Valley Paper</header><div class="ad">Buy boots now. {LONG}</div><main>
    <h2>+On boats</h2><p>+{LONG}<p>+Boats help.<ul><li>+Oars</li><li>+A long rope</li></ul>
    <div class="related"><a>Older news about boats</a></div><p>+{LONG}</main><aside>Weather: rain.
    </aside><form>Your address <button>Send</button></form></body>""",
    f"""<div id="menu"><a>News</a> <a>Sport</a> <a>Weather</a></div><div class="content"><h1>+Night
    trains</h1><p>+They leave at nine.</p><p>+{LONG}</p><table><tr><td>+Nine</td><td>+Ten</td></tr>
    </table></div><div class="comments"><p>{LONG}</p><p>I agree.</p></div><div id="footer">Contact
    </div>""",
    f"""<div><a>Start</a> <a>Shop</a> <a>Help</a></div><div><p>+{LONG}{LONG}</p><p>+{LONG}</p><p>+So it
    went on until the summer came and the water fell at last, to everybody's relief.</p><p>+{LONG}
    </p></div><div><a>Terms</a> <a>Privacy</a></div><div>All rights reserved.</div>""",
    f"""<p><a>One</a> | <a>Two</a> | <a>Three</a></p><h1>+Bread without an oven, for beginners and for
    the patient</h1><p>+{LONG}</p><p>+{LONG}{LONG}</p><p><a>Next page</a></p><p>Share this</p>""",
    f"""<div class="cookie-notice">We use cookies. {LONG}<a>Accept</a></div><article><header><h1>+Salt
    </h1><p>+By a cook</p></header><p>+{LONG}</p><blockquote>+Never too much.</blockquote></article>
    <div class="sidebar"><h3>Most read</h3><p>{LONG}</p></div>""",
    f"""<article><h1>+On wells</h1><p>+{LONG}</p><p>+{LONG}{LONG}</p><ul><li><a>Water</a></li><li><a>
    Wells</a></li><li><a>Stone work</a></li><li><a>All subjects</a></li></ul></article>""",
    f"""<main><p><a>Front page</a></p><p><a>Country</a></p><p><a>Rivers</a></p><h1>+The ferry</h1><p>+{LONG}
    </p><p>+It still runs.</p></main>""",
    f"<div><p>+{LONG}{LONG}</p><p>+{LONG}</p><p>+{LONG}{LONG}</p></div>",
    "<article>+Closed today.</article>",
    "<main><p>+<a>Read the report</a></p></main>",
    f"<article><p>+{LONG}</article>",
    "<footer>Contact</footer>",
    f"""<div class="site-header">The Valley Paper, founded in a year of floods</div><section class="
    banner-text"><p>+{LONG}{LONG}</p><p>+{LONG}{LONG}</p></section><div class="search">Search all
    years of the paper</div>""",
]
