"""Generic DataFrame operators, independent of the offer, order and payment domains."""
