"""Operators that prepare text corpora: sharding, decontamination, source
mixing, de-duplication, page extraction, fixity, quality, tokens, licences."""
