-- The pattern of Unicode white space at either end of a text.
'\A[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+\z'
