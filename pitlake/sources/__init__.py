"""Sources: readers for the landed raw tables, HTML pages and archive listings."""
