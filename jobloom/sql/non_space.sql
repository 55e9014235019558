-- The pattern that only a blank text lacks.
'[^\t-\r\x{85}\p{Z}]'
