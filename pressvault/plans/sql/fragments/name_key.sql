regexp_replace(regexp_replace(lower(nfc_normalize(value)), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')
