"""Column expressions: text cleaning, date labels, quality rules, words, links."""
