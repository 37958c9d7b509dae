"""Main content extraction for web pages, using wrapper induction over all pages of each host."""
