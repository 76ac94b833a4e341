SELECT * FROM master WHERE amount >= 0
