"""DataFrame-to-DataFrame operators that know nothing about insurance:
as-of joins and validity filters, trailing windows, conditional and capped
aggregates, survivors and order statistics, pivots, size-checked broadcasts,
spine joins and connected components."""
