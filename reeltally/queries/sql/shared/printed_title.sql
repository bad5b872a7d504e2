regexp_replace(title, '[\t\r\n]', ' ', 'g')
