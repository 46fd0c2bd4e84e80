"""Productions: family links, Bates numbers, indexes and produced images."""
