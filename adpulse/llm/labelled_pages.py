"""Small web pages, made up for training, in which the main text is marked.

An element with the attribute ``keep`` belongs to the main text with all that it
contains, except for elements with the attribute ``drop``. The attributes are read
as labels only. W stands for a sentence, L for a long one, N for a few words.
"""

W, L, N = "The committee met again on Tuesday to hear the report.", "It was late in the season, and the river, which had risen for days, now stood higher than anyone in the village could remember; still the ferry ran." * 2, "More here"
LINKS = "".join(f'<li><a href="/{i}">{N}</a></li>' for i in range(5))

PAGES = [text.replace("%W", W).replace("%L", L).replace("%N", N).replace("%M", LINKS) for text in [
    "<body><nav><ul>%M</ul></nav><div class=ad>%W</div><article keep><h1>%N</h1><p>%W</p><p>%L</p><p>%N</p></article><footer>&copy; example %W</footer>",
    "<body><nav><ul>%M</ul></nav><div class=ad>%W %W</div><article keep><h1>%W</h1><p>One.</p><p><a href=x>%N</a></p><p>%W</p></article><footer>%W</footer>",
    "<body><nav><ul>%M</ul></nav><div class=advert>%L</div><article keep><h1>%W</h1><p>%N</p></article><footer>&copy; %L</footer>",
    "<body><header><h1>%N</h1><p>%W</p></header><main><article keep><h2>%N</h2><p>%L</p><aside class=related drop><h3>%N</h3><ul>%M</ul></aside><p>%W</p><ul><li>%W</li><li>%N</li></ul></article><section class=comments><h3>%N</h3><div class=comment><p>%W</p></div><div class=comment><p>%L</p></div></section></main><footer><p>%W</p></footer>",
    "<body><div id=header><ul class=menu>%M</ul></div><div id=content keep><h1>%N</h1><p>%L</p><p>%L</p><blockquote>%W</blockquote><div class='share-buttons' drop>%N</div></div><div id=sidebar><h4>%N</h4><ul>%M</ul><p>%W</p></div><div id=footer>%W</div>",
    "<body><div class=cookie-notice><p>%L</p><button>%N</button></div><div class=wrapper><div class=post keep><h2>%N</h2><div class=entry><p>%L</p><p>%W</p><pre>%W</pre></div></div><div class=comments><ol><li><p>%L</p></li><li><p>%W</p></li></ol><form><p>%N</p><label>%N</label></form></div></div>",
    "<body><table><tr><td class=nav><a href=1>%N</a><a href=2>%N</a></td><td keep><p>%L</p><p>%L</p><p>%W</p></td></tr></table><p class=copyright>%W</p>",
    "<body><header><nav><ul>%M</ul></nav></header><main keep><h1>%N</h1><p>%L</p><div class=ad drop>%W</div><h2>%N</h2><p>%W</p><table><tr><td>%N</td><td>%N</td></tr></table></main><aside><p>%L</p></aside><footer><ul>%M</ul></footer>",
    "<body><div class=banner>%W</div><article keep><header><h1>%N</h1></header><section><p>%L</p><p>%N</p></section><div class=notice drop><p>%W</p></div><section><p>%W</p></section><footer drop><p>%N</p></footer><div id=comments drop><p>%L</p><p>%W</p></div></article><form class=newsletter><p>%W</p></form>",
    "<body><article keep><p>%W</p></article><footer>%N</footer>",
    "<body><article keep><h1>%N</h1><p>%W</p><form drop><p>%W</p></form><p>%N</p></article><form><p>%N</p><p>%W</p></form>",
    "<body><main keep><p>%L</p><form class=subscribe drop><h3>%N</h3><p>%W</p></form><p>%W</p></main><form><div>%W</div></form>",
    "<body keep>%L %L",
    "<div keep>%L %L</div><div keep>%L</div>",
    "<body keep><h1>%N</h1><p>%L</p><p>%L</p><p>%W</p>",
    "<body><div class=menu><a href=1>%N</a> <a href=2>%N</a></div><div keep><p>%L</p><p>%L</p><p>%W</p></div><div class=promo><p>%L</p></div><div class=disclaimer>%L</div>",
    "<body><nav><ul>%M</ul></nav><div class=sidebar><p>%L</p><p>%W</p></div><article keep><h1>%N</h1><ul><li>%N</li><li>%W</li><li><a href=1>%N</a></li></ul><p>%W</p></article><div class=popup><p>%W</p></div><footer>%W</footer>",
    "<body><div class=top><a href=1>%N</a><a href=2>%N</a></div><div class=cols><div class=left><a href=3>%N</a><a href=4>%N</a></div><div class=mid keep><h1>%N</h1><p>%L</p><p>%W</p></div></div><div class=bottom><a href=5>%N</a></div>",
    "<body><header><a href=1>%N</a></header><main><h1 keep>%N</h1><div class=story keep><p>%L</p><figure><figcaption>%W</figcaption></figure><p>%W</p></div><div class=related><h3>%N</h3><ul>%M</ul></div></main><footer><p>%W</p></footer>",
    "<body><div role=navigation><ul>%M</ul></div><div role=main keep><h1>%N</h1><h2>%N</h2><p>%W</p><dl><dt>%N</dt><dd>%W</dd></dl></div><div role=complementary class=widget><p>%W</p></div>",
    "<body><table><tr><td class=menu><ul>%M</ul></td><td class=text keep><h1>%N</h1><p>%W</p><p>%L</p></td><td class=ads><p>%W</p></td></tr></table>",
    "<body keep><h2>%N</h2><p>%W</p><pre>%L</pre><ol><li>%W</li><li>%W</li></ol>",
    "<body><div class=alert><p>%W</p></div><section class=content keep><p>%W</p><p>%W</p><blockquote><p>%L</p></blockquote></section><section class=replies><p>%W</p><p>%L</p></section><div class=social><a href=1>%N</a></div>",
    "<body><form><p>%N</p></form><div class=entry keep><h1>%N</h1><p>%L</p></div><form class=reply><p>%W</p><label>%N</label></form>",
]]
