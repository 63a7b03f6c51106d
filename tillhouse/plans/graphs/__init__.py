"""Graph analytics on shop data: product page transitions, product variants and households."""
