"""``python -m tessera <job> <input_dir> ...`` runs a job (see ``tessera.cli``)."""

from tessera.cli import main

raise SystemExit(main())
