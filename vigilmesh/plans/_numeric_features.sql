COLUMNS('^f(0|[4-9]|[1-4][0-9])$')
