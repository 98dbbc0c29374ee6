"""A small labelled table of text blocks, from which the main-text classifier learns.

Each page is a list of lines, made up for this purpose.  A line holds one block: 1 if the block
belongs to the main text, else 0, then its markup.  ``{n}`` stands for n words.
"""

LABELLED_PAGES = """
0 <header><a href="/">{2}</a></header>
0 <nav><ul><li><a href="/a">{1}</a></li>
0 <li><a href="/b">{2}</a></li></ul></nav>
0 <div>{12}</div>
1 <article><h1>{6}</h1>
1 <p>{60}</p>
1 <p>{3}</p>
1 <h2>{2}</h2>
1 <p>{25} <a href="/c">{3}</a> {30}</p>
1 <p><a href="/d">{5}</a></p>
0 <form>{4}</form>
1 <p>{40}</p>
0 <div class="comments">{35}</div></article>
0 <div>{30}</div>
0 <aside><h3>{2}</h3>
0 <p>{28}</p></aside>
0 <footer>{9}</footer>

0 <div class="menu"><a href="/">{1}</a></div>
1 <article><h1>{4}</h1>
1 <p>{2}</p>
1 <ul><li><a href="/x">{4}</a></li>
1 <li><a href="/y">{1}</a></li></ul>
1 <p><a href="/z">{9}</a> {2}</p>
1 <p>{3}</p>
1 <p><a href="/v">{1}</a></p>
1 <p>{12}</p></article>
0 <p>{14}</p>
0 <footer>{6}</footer>

0 <div><a href="/">{3}</a></div>
0 <div>{5}</div>
0 <div><a href="/a">{1}</a> <a href="/b">{1}</a> <a href="/c">{2}</a></div>
1 <h1>{7}</h1>
1 <p>{45}</p>
1 <p>{70} <a href="/d">{2}</a></p>
1 <p>{8}</p>
1 <p>{55}</p>
1 <ul><li>{6}</li>
1 <li>{9}</li></ul>
1 <p>{30}</p>
0 <div><a href="/e">{6}</a></div>
0 <div><a href="/f">{8}</a></div>
0 <div>{3} <a href="/g">{4}</a></div>
0 <div>{7}</div>
0 <div class="footer">{11}</div>

0 <div class="cookie-notice">{22}</div>
0 <p><a href="/">{2}</a></p>
1 <h1>{3}</h1>
1 <p>{18}</p>
1 <p>{12}</p>
0 <p><a href="/h">{3}</a> <a href="/i">{2}</a></p>

0 <nav><a href="/">{2}</a></nav>
1 <article><h2><a href="/k">{5}</a></h2>
1 <ol><li><a href="/l">{3}</a></li>
1 <li>{2}</li>
1 <li><a href="/m">{1}</a></li>
1 <li><a href="/n">{7}</a></li>
1 <li>{4} <a href="/o">{3}</a></li>
1 <li>{1}</li>
1 <li><a href="/p">{2}</a></li>
1 <li>{11}</li>
1 <li><a href="/q">{4}</a> <a href="/r">{4}</a></li></ol>
1 <p>{5}</p></article>
0 <p>{8}</p>

0 <header>{5}</header>
1 <main><h1>{5}</h1>
1 <p>{33}</p>
1 <p>{4}</p>
1 <p><a href="/j">{3}</a></p>
1 <p>{6}</p></main>
0 <div>{16}</div>

1 <p>{9}</p>

1 <h1>{2}</h1>
1 <p>{5}</p>
"""
