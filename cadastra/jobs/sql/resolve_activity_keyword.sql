-- Activity codes whose folded description contains the folded keyword 'Comércio de'.
SELECT codigo, descricao FROM cnaes WHERE contains(upper(translate(coalesce(trim(coalesce(descricao,'')),''), 'ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝàáâãäåçèéêëìíîïñòóôõöùúûüýÿ', 'AAAAAACEEEEIIIINOOOOOUUUUYaaaaaaceeeeiiiinooooouuuuyy')), 'COMERCIO DE')
