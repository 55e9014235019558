-- The pattern of what lies between two words.
'[^\p{L}\p{N}]+'
