"""Table-in, table-out operators: dedup, ids, extraction, frontier, graph, reports."""
