"""Extract listings, auctions, offers and chords from stored web pages, and determine which URLs to fetch next."""
